"""URL keywords that indicate adult, gambling, drug sales, piracy or spam pages."""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from seepwatch.llm.words import TermFinder

_NON_LETTERS = re.compile(r"[\W\d_]+")
# Terms at least this long are rarely a prefix or suffix of a hostname word by chance.
LONG_TERM_LENGTH = 6


@dataclass(frozen=True)
class Vocabulary:
    """Lowercase URL terms. `bet/betting` is one term with two forms; their plurals also match.

    A single `strict` term blocks a URL. `soft` terms block it if at least `min_soft_terms` distinct
    ones match and their total weight reaches `min_soft_weight`. If none is in the host, the total
    is scaled by `path_share`, since news and reference sites also use such words in their paths.
    `fillers` have no weight but act as word boundaries for adjacent terms, as in `thebestcasino`.
    `innocent` is an allowlist of words and phrases inside which matches are ignored.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 1.0
    path_share: float = 0.75
    fillers: Sequence[str] = ()
    innocent: Sequence[str] = ()


def _assign_weight(weight: float, *term_groups: str) -> dict[str, float]:
    return dict.fromkeys(" ".join(term_groups).split(), weight)


DEFAULT_VOCABULARY = Vocabulary(
    strict="""bdsm blowjob brazzers bukkake camgirl camsex chaturbate cialis creampie cumshot
        deepthroat gangbang handjob hentai kamagra keygen levitra livejasmin milf onlyfans piratebay
        porn/porno/pornstar redtube sexcam sexchat sextape spankbang stripchat upskirt viagra warez
        xhamster xnxx xvideo xxx""".split(),
    soft={
        **_assign_weight(
            1.0,
            "anal boob busty erotic/erotica/erotik fetish fuck/fucked/fucking horny nsfw orgy slut",
            "swinger threesome baccarat casino/kasino pokie sportsbook sportwetten togel",
            "phentermine sildenafil tadalafil tramadol valium xanax camrip dvdrip nulled backlink",
        ),
        **_assign_weight(
            0.75,
            "escort hookup naked nude pussy sex/sexy/sexo/sexe tits topless",
            "apuesta bet/betting blackjack bookmaker/bookie gamble/gambling jackpot poker roulette",
            "anabolic steroid crack/cracked torrent counterfeit payday replica",
        ),
        **_assign_weight(
            0.5,
            "adult babe cam/webcam dating hardcore leaked lingerie naughty strip/stripper uncensored",
            "bingo bonus deposit lottery/lotto odds slot spin wager",
            "meds pharmacy pill prescription rx",
            "activator cheat hack pirate serial unblocked",
            "airdrop doubler fake follower forex giveaway loan prize sweepstake",
        ),
        **_assign_weight(
            0.25,
            "amateur chat girl hot mature single teen tube video/vid pic",
            "cash lucky money play vegas win/winner",
            "buy cheap discount generic order",
            "apk download full movie stream watch",
            "bitcoin claim crypto free generator instant live online",
        ),
    },
    fillers="""all and bar best big city club daily easy fast for fun game get gold guide hd house hub
        king land mega my net new no now planet plus pro quick real room royal shop site star store
        super the top toy tv vip web world you your zone""".split(),
    innocent=[
        *"pornic pornichet milford milfoil xxxl xxxlutz xxxi xxxii xxxiii xxxiv xxxv xxxix".split(),
        *(
            "adult education",
            "adult learning",
            "young adult",
            "naked eye",
            "naked mole",
        ),
        *(
            "sex education",
            "same sex",
            "sex offender",
            "sex ratio",
            "blue tits",
            "great tits",
        ),
        *(
            "police escort",
            "ford escort",
            "carbon dating",
            "comic strip",
            "casino royale",
        ),
        *(
            "time slot",
            "serial port",
            "read replica",
            "replica set",
            "cheat sheet",
            "life hack",
        ),
    ],
)


def expand_term_forms(term: str) -> list[str]:
    """Return each slash-separated form of a term along with its plural."""
    return [
        spelling
        for form in term.split("/")
        for spelling in (
            form,
            form + ("es" if form.endswith(("s", "ch", "sh")) else "s"),
        )
    ]


class TermCounter:
    """Counts vocabulary terms in URLs using a single Aho-Corasick automaton."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._strict = frozenset(vocabulary.strict)
        self._innocent = frozenset(vocabulary.innocent)
        terms = [
            *vocabulary.fillers,
            *vocabulary.soft,
            *vocabulary.strict,
            *vocabulary.innocent,
        ]
        self._finder = TermFinder(
            {form: term for term in terms for form in expand_term_forms(term)}
        )

    def count(self, host: str, rest: str) -> tuple[list[str], list[str], float]:
        """Return the matched strict and soft terms (first form of each) and total soft weight."""
        host_terms = set(self._terms(host, is_host=True))
        matched_terms = sorted(host_terms.union(self._terms(rest, is_host=False)))
        strict = [term for term in matched_terms if term in self._strict]
        soft = [term for term in matched_terms if term in self._vocabulary.soft]
        scale = self._vocabulary.path_share if host_terms.isdisjoint(soft) else 1.0
        weight = scale * sum(map(self._vocabulary.soft.get, soft))
        return (
            *([term.partition("/")[0] for term in terms] for terms in (strict, soft)),
            weight,
        )

    def _terms(self, url_part: str, is_host: bool) -> Iterator[str]:
        text = _NON_LETTERS.sub(" ", f" {unquote(url_part).lower()} ")
        matches = sorted(self._finder.find(text))
        # A word boundary is a space, or an adjacent term that has a boundary on its far side.
        left_bounded, right_bounded = set(), set()
        for start, end, _ in matches:
            if start in left_bounded or text[start - 1] == " ":
                left_bounded.update((start, end))
        for start, end, _ in reversed(matches):
            if end in right_bounded or text[end] == " ":
                right_bounded.update((start, end))
        allowlist_mask = bytearray(len(text))
        for start, end, term in matches:
            if (
                term in self._innocent
                and start in left_bounded
                and end in right_bounded
            ):
                allowlist_mask[start:end] = b"\1" * (end - start)
        for start, end, term in matches:
            min_boundaries = (
                1
                if is_host and (term in self._strict or end - start >= LONG_TERM_LENGTH)
                else 2
            )
            if (start in left_bounded) + (
                end in right_bounded
            ) >= min_boundaries and allowlist_mask.find(0, start, end) >= 0:
                yield term
