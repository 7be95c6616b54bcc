"""Personal data in texts: patterns propose spans, checksums and context decide.

Patterns are written so that a match starts at the beginning of its run of
characters and never backtracks, which keeps the search linear in the text.
All work is done by Spark's own text and array functions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The type of lists of spans.
SPANS = "array<struct<start:int,rank:int,end:int,score:double>>"
#: Spans that are gathered or masked together.
PART = 128
#: A proposed span is personal data from this score on.
LEAST_SCORE = 0.6
#: Characters before a span that are searched for context words.
CONTEXT_LENGTH = 40

#: In the order in which spans at the same place are listed.
KINDS = ["email", "ip", "card", "phone", "iban", "local_phone", "inner_card"]
#: What masked spans are replaced by, if not by their kind's name.
LABELS = {"inner_card": "card"}

#: What each kind's spans look like.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])",
    "local_phone": r"(?<![0-9A-Za-z+])\(?0[0-9](?:[\x20()/.-]{0,2}[0-9]){6,12}(?![0-9A-Za-z])",
}
#: Letters and digits after the check digits of each country's account numbers.
ACCOUNT_LENGTHS = {
    11: "NO", 12: "BE|BI", 14: "DK|FI|FO|GL|NL|FK|SD", 15: "MK|SI", 16: "AT|BA|EE|KZ|LT|LU|XK|MN", 17: "CH|CR|HR|LI|LV", 18: "BG|BH|DE|GB|GE|IE|ME|RS|VA",
    19: "AE|GI|IL|IQ|OM|SO|TL", 20: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 21: "LY|PT|ST", 22: "IS|TR", 23: "DJ|FR|GR|IT|MC|MR|SM", 24: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    25: "BR|EG|PS|QA|UA", 26: "JO|KW|MU|YE", 27: "MT|SC", 28: "LC", 29: "RU",
}
#: Numbers of a fixed form, sought at every place where one can begin, also inside a longer match that failed its test.
INNER_PATTERNS = {
    "iban": r"(?<![A-Za-z0-9])(?:" + "|".join(rf"(?:{c})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n}}}" for n, c in ACCOUNT_LENGTHS.items()) + ")(?![A-Za-z0-9])",
    # no issuer's numbers begin with 0, 1, 20 or 21, but years do
    "inner_card": r"(?<![0-9])(?!0|1|20|21)[0-9]{4}(?:(?<four>[\x20-]?)[0-9]{4}\k<four>[0-9]{4}\k<four>[0-9]{4}|(?<six>[\x20-]?)[0-9]{6}\k<six>[0-9]{5})(?![0-9])",
}
#: A text without this has no span of the kind.
SIGNS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]++\.[0-9]",
    "card": r"[0-9](?:[\x20-]?[0-9]){13}",
    "phone": r"\+[0-9]",
    "iban": r"[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]",
    "local_phone": r"0[0-9][\x20()/.0-9-]{6}",
    "inner_card": r"[0-9]{4}[\x20-]?[0-9]{4}[0-9\x20-]{7}",
}
#: Words that make a nearby number more likely to be of the kind.
CONTEXT = {
    "iban": r"(?i)\b(iban|account|konto|compte|cuenta|bank)\b",
    "local_phone": r"(?i)\b(phone|tel|telefon|telephone|téléphone|teléfono|mobile|mobil|call|fax)\b",
}
#: Between two numbers of a list, of which the second is of the first one's kind.
LISTED = r"(?i)^[^\p{L}\p{N}]*(?:(?:and|or|und|oder|et|ou|y|o)[^\p{L}\p{N}]+)?$"
#: The score of a span that passes its kind's test, without context words.
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.9, "phone": 0.7, "iban": 0.8, "local_phone": 0.3, "inner_card": 0.9}
CONTEXT_BONUS = 0.4

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` needs it in a loop."""
    return F.element_at(F.transform(F.array(value), use), 1)


def luhn(digits: Column) -> Column:
    """Whether the digits' last one is their Luhn check digit."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = F.when(digit * 2 > 9, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(i % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an international account number has the right check digits."""
    moved = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))

    def add(rest: Column, char: Column) -> Column:
        value = F.ascii(char) - F.when(char >= "A", 55).otherwise(48)
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, char: F.when(char == "", rest).otherwise(add(rest, char))) == 1


def _passes(kind: str, match: Column) -> Column:
    """The kind's test of a proposed span."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind in ("card", "inner_card"):
        return F.length(digits).between(14, 19) & _with(digits, luhn)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "iban":
        return mod_97(F.replace(match, F.lit(" "), F.lit("")))
    return F.lit(True)


def _gather(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column, Column]]) -> Column:
    """The spans that ``step`` yields as it goes through an array.

    It takes a state and an item and gives the next state, whether there is a
    span, and the span.  Every step of a loop copies what it has gathered, so
    spans are gathered for PART items at a time.
    """
    none = F.array().cast(SPANS)

    def add(state: Column, item: Column) -> Column:
        own, found, span = step(state["own"], item)
        return F.struct(own.alias("own"), F.when(found, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    def gather(listed: Column) -> Column:
        def add_part(state: Column, i: Column) -> Column:
            def end(part: Column) -> Column:
                return F.struct(part["own"].alias("own"), F.concat(state["parts"], F.array(part["spans"])).alias("parts"))

            first = F.struct(state["own"].alias("own"), none.alias("spans"))
            return F.aggregate(F.slice(listed, i * PART + 1, F.lit(PART)), first, add, end)

        first = F.struct(start.alias("own"), F.array().cast(f"array<{SPANS}>").alias("parts"))
        numbers = F.sequence(F.lit(0), F.floor(F.size(listed) / PART).cast("int"))
        return F.aggregate(numbers, first, add_part, lambda state: F.flatten(state["parts"]))

    return _with(items, gather)


def _span(kind: str, start: Column, end: Column, score: Column) -> Column:
    return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), score.alias("score"))


def _matches(text: Column, kind: str) -> tuple[Column, Column]:
    """The texts between the kind's matches, one more than those, and the matches."""
    return F.split(text, PATTERNS[kind], -1), F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))


def _spans(text: Column, kind: str) -> Column:
    """Accepted spans of a kind as (start, rank of the kind, end, score)."""
    pieces, matches = _matches(text, kind)

    def step(state: Column, found: Column) -> tuple[Column, Column, Column]:
        start = state["at"] + F.length(found["0"])
        end = start + F.length(found["1"])
        score, nearby = F.lit(SCORES[kind]), F.lit(False)
        if kind in CONTEXT:
            nearby = F.right(found["0"], F.lit(CONTEXT_LENGTH)).rlike(CONTEXT[kind]) | (state["listed"] & found["0"].rlike(LISTED))
            score = score + F.when(nearby, CONTEXT_BONUS).otherwise(0.0)
        accepted = _passes(kind, found["1"]) & (score >= LEAST_SCORE)
        return F.struct(end.alias("at"), (accepted & nearby).alias("listed")), accepted, _span(kind, start, end, score)

    pairs = F.arrays_zip(F.slice(pieces, F.lit(1), F.size(matches)).alias("0"), matches.alias("1"))
    found = _gather(pairs, F.struct(F.lit(0).alias("at"), F.lit(False).alias("listed")), step)
    return F.when(text.rlike(SIGNS[kind]), found).otherwise(F.array().cast(SPANS))


def _inner_spans(text: Column, kind: str, known: str) -> Column:
    """Spans of a fixed form that pass their test and overlap none of the ``known`` kind."""
    # accepted spans of the known kind become as many letters that no number has
    pieces, matches = _matches(text, known)
    hidden = F.transform(matches, lambda match: F.when(_passes(known, match), F.repeat(F.lit("x"), F.length(match))).otherwise(match))
    # the space keeps a match at the very beginning apart from the piece before it
    rest = F.concat(F.lit(" "), F.array_join(F.flatten(F.zip_with(pieces, hidden, lambda piece, match: F.array(piece, match))), ""))

    def find(rest: Column) -> Column:
        # each piece but the first begins with a match, which may reach into the next ones
        pieces = F.split(rest, f"(?={INNER_PATTERNS[kind]})", -1)
        matches = F.regexp_extract_all(rest, F.lit(f"(?=({INNER_PATTERNS[kind]}))"), F.lit(1))
        return F.arrays_zip(F.transform(pieces, F.length).alias("0"), F.concat(matches, F.array(F.lit(""))).alias("1"))

    def step(state: Column, found: Column) -> tuple[Column, Column, Column]:
        start = state["at"] + found["0"]
        end = start + F.length(found["1"])
        accepted = (found["1"] != "") & (start >= state["free"]) & _passes(kind, found["1"])
        return F.struct(start.alias("at"), F.when(accepted, end).otherwise(state["free"]).alias("free")), accepted, _span(kind, start, end, F.lit(SCORES[kind]))

    found = _gather(_with(rest, find), F.struct(F.lit(-1).alias("at"), F.lit(0).alias("free")), step)
    return F.when(text.rlike(SIGNS[kind]), found).otherwise(F.array().cast(SPANS))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with ``spans``: the personal data in each text.

    ``spans`` is an array of ``start``, ``rank``, ``end`` and ``score``, in
    code points with an exclusive end, sorted by start and then by kind
    (``rank`` counts in KINDS).  Spans of one kind do not overlap, those of
    different kinds may.  An ``inner_card`` is a card number inside a longer run
    of digits that is none as a whole.  A NULL or empty text has none.  A column named
    ``spans`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    found = [_spans(text, kind) for kind in PATTERNS] + [_inner_spans(text, "iban", "iban"), _inner_spans(text, "inner_card", "card")]
    return documents.withColumn("spans", F.array_sort(F.concat(*found)))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["rank"] + 1), s["start"], s["end"])), ",")


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with each span of personal data replaced by its kind in brackets.

    Of overlapping spans the first names the kind.  ``n_chars``, if there is
    such a column, follows the new text; texts without personal data stay as
    they are.
    """
    own = {"spans": "_own_spans"}  # a column of the documents, not the spans found here
    found = find_personal_data(documents.withColumnsRenamed(own))

    def merge(last: Column, span: Column) -> tuple[Column, Column, Column]:
        longer = F.struct(last["start"].alias("start"), last["rank"].alias("rank"), F.greatest(last["end"], span["end"]).alias("end"), last["score"].alias("score"))
        apart = span["start"] >= last["end"]
        return F.when(apart, span).otherwise(longer), apart & (last["end"] > 0), last

    # a span is complete when the next one begins apart from it, so one beyond any text comes last
    before, beyond = (_span(KINDS[0], F.lit(at), F.lit(at), F.lit(0.0)) for at in (0, (1 << 31) - 1))
    merged = found.withColumn("spans", F.when(F.size("spans") > 0, _gather(F.concat("spans", F.array(beyond)), before, merge)).otherwise(F.col("spans")))
    labels = F.array(*[F.lit(f"[{LABELS.get(kind, kind).upper()}]") for kind in KINDS])
    spans, text = F.col("spans"), F.col("text")

    def end_before(listed: Column, i: Column) -> Column:
        return F.when(i > 0, F.element_at(listed, F.greatest(i, F.lit(1)))["end"]).otherwise(0)

    def masked_part(i: Column) -> Column:
        """The text up to the end of the part's last span; cutting it out first keeps the way to each span short."""
        begin, part = end_before(spans, i * PART), F.slice(spans, i * PART + 1, F.lit(PART))
        cut = F.substring(text, begin + 1, F.element_at(part, -1)["end"] - begin)

        def replaced(given: Column) -> Column:
            def replace(span: Column, j: Column) -> Column:
                at = F.when(j > 0, end_before(given["part"], j)).otherwise(given["begin"])
                return F.concat(F.substring(given["cut"], at - given["begin"] + 1, span["start"] - at), F.element_at(labels, span["rank"] + 1))

            return F.array_join(F.transform(given["part"], replace), "")

        return _with(F.struct(begin.alias("begin"), part.alias("part"), cut.alias("cut")), replaced)

    parts = F.sequence(F.lit(0), F.floor((F.size(spans) - 1) / PART).cast("int"))
    rest = F.substr(text, F.element_at(spans, -1)["end"] + 1)
    masked = F.when(F.size(spans) > 0, F.concat(F.array_join(F.transform(parts, masked_part), ""), rest)).otherwise(text)
    columns = {"text": masked}
    if "n_chars" in documents.columns:
        columns["n_chars"] = F.when(F.size(spans) > 0, F.length(masked)).otherwise(F.col("n_chars")).cast(documents.schema["n_chars"].dataType)
    return merged.withColumns(columns).drop("spans").withColumnsRenamed({name: given for given, name in own.items()})
