"""PII detection with built-in Spark functions: regex matching, validation and context-based scoring.

The patterns use possessive quantifiers and match only at the start of a run of their characters. They
find the same leftmost matches as their naive equivalents, but in linear time and without deep recursion.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.batches import whole_text

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
SUPPORT_BONUS = 0.3
DOUBT_PENALTY = 0.2


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` or a nested lambda references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .try_cast("int")
        )

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, term: (total + term) % 10) == 0


def passes_mod_97(account: Column) -> Column:
    """Check whether an IBAN, without spaces, has valid check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).try_cast(
                "int"
            )
            % 97
        )

    rotated = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, "[.]"), lambda octet: octet.try_cast("int") <= 255)


def _is_card(match: Column) -> Column:
    return _bind_once(
        _extract_digits(match),
        lambda digits: F.length(digits).between(14, 19) & passes_luhn(digits),
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    account = F.replace(match, F.lit(" "))
    return F.length(account).between(15, 34) & passes_mod_97(account)


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recogniser:
    """Detection rules for one kind of PII.

    Matches of ``pattern`` that pass the ``confirm`` validator get a base ``score``. A nearby ``supporting``
    keyword raises the score and a ``doubting`` keyword lowers it. Texts without ``marker`` are skipped.
    """

    kind: str
    pattern: str
    score: float
    supporting: tuple[str, ...]
    doubting: tuple[str, ...] = ("order", "invoice", "serial", "tracking", "isbn")
    confirm: Callable[[Column], Column] = F.isnotnull
    marker: str = ""


_PHONE_WORDS = ("phone", "telephone", "tel", "mobile", "cell", "call", "fax")

# High-confidence kinds that are reported regardless of context.
BASE_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.9,
        supporting=("email", "mail", "contact"),
        doubting=("placeholder", "sample"),
        marker="@",
    ),
    Recogniser(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.7,
        supporting=("ip", "address", "host", "client", "server"),
        doubting=("version", "release", "build", "section"),
        confirm=_is_ip,
    ),
    Recogniser(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        score=0.8,
        supporting=("card", "credit", "debit", "visa", "mastercard", "payment"),
        confirm=_is_card,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        score=0.7,
        supporting=_PHONE_WORDS,
        confirm=_is_phone,
        marker="+",
    ),
)
RECOGNISERS = (
    *BASE_RECOGNISERS,
    Recogniser(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?!\w)",
        score=0.8,
        supporting=("iban", "account", "bank", "transfer"),
        confirm=_is_iban,
    ),
    Recogniser(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.3,
        supporting=("ssn", "social security", "taxpayer"),
        confirm=_is_ssn,
        marker="-",
    ),
    Recogniser(
        "local_phone",
        r"(?<![\w+-])(?<![0-9]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![\w-])",
        score=0.3,
        supporting=_PHONE_WORDS,
        marker="-",
    ),
)


def _prefix_sums(numbers: Column) -> Column:
    """Compute the prefix sums of a non-empty array in O(log n) passes. Appending to an accumulator would be O(n^2)."""

    def add_shifted(totals: Column, power: Column) -> Column:
        shift = F.pow(2, power).cast("int")
        return F.transform(
            totals,
            lambda total, i: total + F.coalesce(F.get(totals, i - shift), F.lit(0)),
        )

    return _bind_once(
        numbers,
        lambda initial: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(initial)))), initial, add_shifted
        ),
    )


def _score_match(recogniser: Recogniser, before: Column, after: Column) -> Column:
    context = F.concat_ws(
        " ", F.right(before, F.lit(CONTEXT_CHARS)), F.left(after, F.lit(CONTEXT_CHARS))
    )

    def has_keyword(words: tuple[str, ...]) -> Column:
        return (
            context.rlike(rf"(?i)\b(?:{'|'.join(words)})\b").cast("int")
            if words
            else F.lit(0)
        )

    adjustment = SUPPORT_BONUS * has_keyword(
        recogniser.supporting
    ) - DOUBT_PENALTY * has_keyword(recogniser.doubting)
    return F.round(F.least(recogniser.score + adjustment, F.lit(1.0)), 2)


def _confirmed_spans(text: Column, recogniser: Recogniser, rank: int) -> Column:
    """Return one recogniser's validated spans, or null. Offsets are cumulative lengths of the matches and the gaps between them."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            fields = {
                "start": end - F.length(matches[i]),
                "rank": F.lit(rank),
                "end": end,
                "kind": F.lit(recogniser.kind),
                "score": _score_match(recogniser, gaps[i], gaps[i + 1]),
            }
            record = F.struct(*(value.alias(name) for name, value in fields.items()))
            return F.when(recogniser.confirm(matches[i]), record)

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.array_compact(F.transform(_prefix_sums(segment_lengths), build_span))

    def build_spans_or_null(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            _bind_once(
                F.split(text, recogniser.pattern),
                lambda gaps: build_spans(matches, gaps),
            ),
        )

    candidates = F.regexp_extract_all(text, F.lit(recogniser.pattern), 0)
    return F.when(
        text.contains(recogniser.marker), _bind_once(candidates, build_spans_or_null)
    )


def personal_spans(
    text: Column,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of ``start, end, kind, score`` structs, sorted by start offset and then by recogniser order."""

    def find_spans(bound_text: Column) -> Column:
        spans_by_kind = [
            _confirmed_spans(bound_text, recogniser, rank)
            for rank, recogniser in enumerate(recognisers)
        ]
        return F.sort_array(F.flatten(F.array_compact(F.array(*spans_by_kind))))

    accepted_spans = F.filter(
        _bind_once(text, find_spans), lambda span: span["score"] >= min_score
    )
    return F.transform(accepted_spans, lambda span: span.dropFields("rank"))


def find_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``personal_spans`` to each row, without a shuffle or Python UDFs.

    Offsets are in code points and ends are exclusive. Each recogniser finds its leftmost
    non-overlapping matches; a match that fails validation is dropped and no part of it is
    rescanned. Spans of different kinds may overlap, and ``min_score`` is inclusive.
    The context window is ``CONTEXT_CHARS`` on each side, up to the next match of the same pattern.
    A null or empty text yields an empty array, and duplicate rows are processed independently.
    """
    return docs.withColumn(
        "personal_spans", personal_spans(whole_text(), recognisers, min_score)
    )
