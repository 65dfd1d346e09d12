"""Plain Python reference implementations of each job, used to verify the Spark results.

These implementations favor simplicity over scalability and share no code with the
library. Each takes `Data` and returns the job's rows as tuples.
"""

from tests.plain import branches, catalog, exposure, history, reports, results, text
from tests.plain.data import EXPECTED, Data

__all__ = [
    "EXPECTED",
    "Data",
    "branches",
    "catalog",
    "exposure",
    "history",
    "reports",
    "results",
    "text",
]
