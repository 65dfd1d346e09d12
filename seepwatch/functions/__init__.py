"""Row-level expression builders.

Except for those in `matching`, these functions take and return Spark SQL expression strings, so
they can be nested in each other and in lambdas, and Spark parses the result in a single call:

    values.selectExpr(f"{entropy('token')} AS entropy")

Values from users or tables are only interpolated into an expression through `sql.literal`.
"""
