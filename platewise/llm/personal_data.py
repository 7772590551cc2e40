"""Personal data in texts: e-mail and IP addresses, card numbers and phone numbers.

Fixed patterns find what is written in the usual way. Beyond those, broad patterns propose
overlapping candidates (numbers in groups, addresses with ``at`` and ``dot`` spelt out),
and gradient-boosted trees judge each by its form and the words before it. A candidate is
accepted above the threshold of its kind, which is set on examples held back from training.

Everything here is a column expression, the fitted trees included, so a text is searched
where it lies: no shuffle, no join and no Python on the executors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.support import bound, unused_name

KINDS = ("email", "ip", "card", "phone")
_SPAN = "array<struct<kind:string,start:int,end:int,match:string>>"

# The possessive quantifiers and look-behinds only save time: they skip starts inside a run
# of characters that has already failed, except where the previous match has ended.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[ -]?+[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

#: Broad patterns for candidates: long numbers, numbers in groups, groups with brackets, spelt-out addresses.
_NUMBERS = (
    r"(?<![0-9])[0-9]{7,}+",
    r"(?<![0-9])[0-9]{2,6}+(?:[ ./-][0-9]{2,7}+){1,5}+(?![0-9])",
    r"\(?[0-9]{2,5}\)?[ /.-]{1,2}[0-9]{2,5}(?:[ .-][0-9]{2,5}){0,3}+(?![0-9])",
)
#: Groups of digits in a row, of which any part can be a number of its own.
_RUN = r"\(?(?<![0-9])[0-9]{2,7}+(?![0-9])\)?(?:[ ./-]{1,2}\(?[0-9]{2,7}+(?![0-9])\)?)++"
_GROUP = r"\(?[0-9]++\)?"
_RUN_DIGITS = (9, 19)
_HOST = r"(?:\(at\)|\[at\]|@| at ) ?[a-z0-9-]{2,40}+"
_DOT = r" ?(?:\(dot\)|\[dot\]|\.| dot )"
_SPELT_OUT = rf"(?i)(?<![a-z0-9._-])[a-z0-9._-]{{2,40}}+ ?{_HOST}(?:{_DOT} ?[a-z0-9-]{{2,20}}+){{1,3}}+"
# texts without these are not searched at all
_SOME_NUMBER = r"[0-9]{2}[ ()./-]{0,3}[0-9]{2}"
_SOME_ADDRESS = rf"(?i){_HOST}{_DOT}"
_CONTEXT = 24


#: A text is searched in pieces of at least this many characters, so that its length costs only time in proportion.
_PIECE = 1000
# A piece ends where no pattern can go on: after a character that is in none of them, or between
# two words that are not part of a spelt-out address.
_OUTSIDE = r"[^A-Za-z0-9 ._%+()\[\]@/-](?![0-9])"
_BETWEEN_WORDS = r"(?<=[A-Za-z])(?<! at)(?<! dot) (?=[A-Za-z])(?!at |dot )"
_PIECES = rf"(?is).{{{_PIECE},}}?(?:{_OUTSIDE}|{_BETWEEN_WORDS}|\z)|.+\z"


def _word_before(span: Column, words: str) -> Column:
    return span["before"].rlike(rf"(?i)(?:{words})[^0-9]{{0,14}}$")


def _features(span: Column) -> dict[str, Column]:
    """What the trees know about a candidate: its form, and the text around it."""
    match, groups = span["match"], F.split(span["match"], "[^0-9]+")
    return {
        "digits": F.length(_digits(span)),
        "length": F.length(match),
        "groups": F.size(groups),
        "longest_group": F.array_max(F.transform(groups, F.length)),
        "last_group": F.length(F.regexp_extract(match, "[0-9]*$", 0)),
        "separators": F.size(F.array_distinct(F.regexp_extract_all(match, F.lit("[ ./-]"), F.lit(0)))),
        "neighbours": span["before"].rlike(r"[0-9]\)?[ ./-]{1,2}$").cast("int") + span["after"].rlike(r"^[ ./-]\(?[0-9]").cast("int"),
        "checksum": F.coalesce(F.call_function("luhn_check", _digits(span)), F.lit(False)),
        "bracket": match.startswith("("),
        "points": F.length(match) - F.length(F.replace(match, F.lit("."), F.lit(""))),
        "touches": span["before"].rlike(r"[\p{L}\p{N}_.,/=-]$") | span["after"].rlike(r"^(?:[\p{L}\p{N}_=-]|[.,/][0-9])"),
        "date": match.rlike(r"^(?:19|20)[0-9]{2}[-./ ]?(?:0[1-9]|1[0-2])[-./ ]?(?:[0-2][0-9]|3[01])|^[0-3]?[0-9][-./][01]?[0-9][-./](?:19|20)[0-9]{2}"),
        "years": match.rlike("^(?:(?:19|20)[0-9]{2}[-./ ]?){2,}$"),
        "phone_word": _word_before(span, "tel|phone|call|fax|mobil|cell|dial|sms|ring"),
        "card_word": _word_before(span, "card|visa|credit|debit|account|konto|carte|tarjeta"),
        "mail_word": _word_before(span, "mail|contact|write|reach|message"),
        "other_word": _word_before(span, "order|isbn|version|serial|ref|invoice|number|id|total|price|since|date|code"),
        "spelt_out": match.rlike(r"(?i)[(\[](?:at|dot)[)\]]"),
        "two_words": match.rlike("(?i)(?: at |@).* dot "),
    }


def _found(text: Column, pattern: str, kind: str, accepted=None) -> Column:
    """Matches of ``pattern``, leftmost first, with their places in code points."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # the texts between the matches give the places
    pairs = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["match"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(F.filter(pairs, lambda p: p["match"].isNotNull()), empty, step, lambda done: done["spans"])
    return F.filter(spans, accepted) if accepted else spans


def _digits(span: Column) -> Column:
    return F.regexp_replace(span["match"], "[^0-9]", "")


def usual_spans(text: Column) -> Column:
    """Spans of the fixed patterns, by kind and then by start. Spans of one kind never overlap."""
    none = F.array().cast(_SPAN)
    number = text.rlike("[0-9]")
    return F.concat(
        F.when(F.contains(text, F.lit("@")), _found(text, _EMAIL, "email")).otherwise(none),
        F.when(number, _found(text, _IP, "ip", lambda s: s["match"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))).otherwise(none),
        F.when(
            number, _found(text, _CARD, "card", lambda s: F.length(_digits(s)).between(13, 19) & F.call_function("luhn_check", _digits(s)))
        ).otherwise(none),
        F.when(F.contains(text, F.lit("+")), _found(text, _PHONE, "phone", lambda s: F.length(_digits(s)).between(9, 15))).otherwise(none),
    )


def _parts(run: Column) -> Column:
    """Spans of two and more consecutive groups of a run that have as many digits as a phone or card number."""

    def from_group(groups: Column, first: Column, i: Column) -> Column:
        def upto(last: Column) -> Column:
            match = F.substring(run["match"], first["start"] + 1, last["end"] - first["start"])
            start, end = run["start"] + first["start"], run["start"] + last["end"]
            return F.struct(run["kind"].alias("kind"), start.alias("start"), end.alias("end"), match.alias("match"))

        # a group has two digits at least
        following = F.slice(groups, i + 2, F.lit(_RUN_DIGITS[1] // 2 - 1))
        return F.filter(F.transform(following, upto), lambda s: F.length(_digits(s)).between(*_RUN_DIGITS))

    return bound(_found(run["match"], _GROUP, ""), lambda groups: F.flatten(F.transform(groups, lambda g, i: from_group(groups, g, i))))


def candidates(text: Column, earlier: Column | None = None) -> Column:
    """Overlapping proposals with the features that the trees read; ``earlier`` is what stands before ``text``."""
    earlier = F.lit("") if earlier is None else earlier
    none = F.array().cast(_SPAN)
    parts = F.flatten(F.transform(_found(text, _RUN, ""), _parts))
    numbers = F.when(text.rlike(_SOME_NUMBER), F.array_distinct(F.concat(*(_found(text, p, "") for p in _NUMBERS), parts))).otherwise(none)
    proposed = F.concat(numbers, F.when(text.rlike(_SOME_ADDRESS), _found(text, _SPELT_OUT, "")).otherwise(none))

    def described(span: Column) -> Column:
        first = F.greatest(span["start"] - _CONTEXT, F.lit(0))
        before = F.concat(earlier, F.substring(text, first + 1, span["start"] - first))
        return F.struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            span["match"].alias("match"),
            F.right(before, F.lit(_CONTEXT)).alias("before"),
            F.substring(text, span["end"] + 1, F.lit(2)).alias("after"),
        )

    def measured(span: Column) -> Column:
        kind = F.when(span["match"].rlike("[A-Za-z]"), "email").when(F.length(_digits(span)) >= 13, "card").otherwise("phone")
        values = [value.cast("double").alias(name) for name, value in _features(span).items()]
        return F.struct(kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end"), span["match"].alias("match"), *values)

    return F.transform(F.transform(proposed, described), measured)


@dataclass(frozen=True)
class Judge:
    """Fitted trees as nested tuples (feature, threshold, low, high) or leaf values, and a threshold for each kind."""

    trees: tuple
    thresholds: tuple[tuple[str, float], ...]

    def score(self, candidate: Column) -> Column:
        """Chance from 0 to 1 that a candidate is personal data."""

        def value(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, low, high = node
            return F.when(candidate[feature] <= threshold, value(low)).otherwise(value(high))

        margin = sum((value(tree) * weight for weight, tree in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))

    def accepts(self, candidate: Column) -> Column:
        limit = F.lit(2.0)
        for kind, threshold in self.thresholds:
            limit = F.when(candidate["kind"] == kind, threshold).otherwise(limit)
        return self.score(candidate) >= limit


#: Made-up examples for training: the values between bars are personal data if the flag is 1. A
#: nine stands for a random digit, ``%`` for a random word.
_EXAMPLES = (
    (1, "% % |9999 9999 9999 9999| % %"),
    (1, "% card |9999-9999-9999-9999| %"),
    (1, "% % |9999999999999999| % %"),
    (1, "% |9999999999999999|. % %"),
    (1, "% account |9999.9999.9999.9999| %"),
    (1, "% % |999999999999999| %"),
    (1, "% call |(999) 999-9999| % %"),
    (1, "% % |(999) 999-9999| % %"),
    (1, "% % |999-999-9999| % %"),
    (1, "% phone: |999 999 9999| %"),
    (1, "% tel |0999 9999999| % %"),
    (1, "% mobile |0999/9999999| %"),
    (1, "% fax |999.999.9999| %"),
    (1, "% contact |% (at) %.com| % %"),
    (1, "% % |% [at] % [dot] org| % %"),
    (1, "% mail |% at % dot com| % %"),
    (1, "% % |% at % [dot] org| % %"),
    (1, "% % |%@% dot com| % %"),
    (1, "% % |999-999-9999| |999-999-9999| %"),
    (1, "% |999 999 9999| |999 999 9999| % %"),
    (1, "% |(999) 999-9999| |(999) 999-9999| % %"),
    (1, "% % |999-999-9999| 99 %"),
    (1, "% % 99 |999-999-9999| % %"),
    (1, "% |9999 9999 9999 9999| 99/99 % %"),
    (1, "% |9999-9999-9999-9999| |9999-9999-9999-9999| %"),
    (0, "% order |99999999| % %"),
    (0, "% % |99999999| % %"),
    (0, "% order number |9999999999| % %"),
    (0, "% since |2019-08-14 12:99:99| % %"),
    (0, "% % |20230714999999| % %"),
    (0, "% isbn |978-9-99-999999-9| %"),
    (0, "% price |9 999 999| % %"),
    (0, "% % |999 999 999| % %"),
    (0, "% % 9.|99999999999999| % %"),
    (0, "% id |99999999999999999999999| % %"),
    (0, "% % |999999999999999999999| % %"),
    (0, "% code ab|9999999999999999|cd %"),
    (0, "% version |99.99.9999| %"),
    (0, "% % |1999-2004| % %"),
    (0, "% % |2001 2002 2003 2004 2005 2006| %"),
    (0, "% % |2019-08-14 2020-11-23| % %"),
    (0, "% % |99 999 99 9999 999 99 99| % %"),
    (0, "% % |14.08.2019| % %"),
    (0, "% % |% at %.% %| %"),
    (0, "% % |% at %. %| % %"),
    (0, "% looked |% at %.com| % %"),
    (0, "% serial |9999-9999-99| %"),
)
_WORDS = ("river", "and", "maple", "the", "stone", "of", "window", "with", "garden", "lamp", "under", "north", "paper", "blue")


def examples(spark: SparkSession, copies: int = 80) -> DataFrame:
    """(id, text, personal, label): every example ``copies`` times, with other digits and words each time."""
    words = F.array(*map(F.lit, _WORDS))
    forms = F.array(*(F.struct(F.lit(flag).alias("label"), F.lit(form).alias("form")) for flag, form in _EXAMPLES))

    def filled(mark: Column, at: Column) -> Column:
        draw = F.xxhash64("id", at)
        word = F.element_at(words, (F.pmod(draw, F.lit(len(_WORDS))) + 1).cast("int"))
        return F.when(mark == "9", F.pmod(draw, F.lit(10)).cast("string")).when(mark == "%", word).otherwise(mark)

    rows = spark.range(0, copies * len(_EXAMPLES), 1, 2).select("id", forms[(F.col("id") % len(_EXAMPLES)).cast("int")].alias("own"))
    rows = rows.select("id", F.array_join(F.transform(F.split("own.form", ""), filled), "").alias("marked"), "own.label")
    between = F.filter(F.split("marked", r"\|"), lambda _, i: i % 2 == 1)
    return rows.select("id", F.replace("marked", F.lit("|"), F.lit("")).alias("text"), between.alias("personal"), "label")


def judged_examples(spark: SparkSession) -> DataFrame:
    """The candidates found in the examples; ``label`` is 1 for those that cover a personal value and no more."""
    found = examples(spark).select("id", "personal", "label", F.explode(candidates(F.col("text"))).alias("c"))
    return found.select("id", "c.*", (F.col("label") * F.array_contains("personal", F.trim("c.match")).cast("int")).cast("double").alias("label"))


def _tree(lines: list[str], names: list[str]):
    """A tree from its printed form, which lists both branches of a node one after the other."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return float(line.split(":")[1])
    feature, threshold = re.search(r"feature (\d+) <= ([-0-9.E]+)", line).groups()
    low = _tree(lines, names)
    lines.pop(0)
    return names[int(feature)], float(threshold), low, _tree(lines, names)


@lru_cache(maxsize=1)
def _fitted(_application: str, precision: float) -> Judge:
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler

    spark = SparkSession.getActiveSession()
    rows = judged_examples(spark)
    names = [c for c in rows.columns if c not in ("id", "kind", "start", "end", "match", "label")]
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    held_out = F.pmod(F.xxhash64("id"), F.lit(3)) == 0
    model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=5).fit(rows.where(~held_out).select("features", "label").coalesce(1))
    trees = []
    for weight, tree in zip(model.treeWeights, model.trees):
        trees.append((float(weight), _tree(tree.toDebugString.strip().split("\n")[1:], names)))
    judge = Judge(tuple(trees), ())

    # the lowest threshold of each kind above which enough of the held-out candidates are right
    row = F.struct(*(F.col(c) for c in ("kind", *names)))
    scored = rows.where(held_out).select("kind", "label", F.round(judge.score(row), 2).alias("score"))
    counts = scored.groupBy("kind", "score").agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("all")).collect()
    thresholds = {}
    for kind in {r["kind"] for r in counts}:
        right = all_ = 0
        for r in sorted((r for r in counts if r["kind"] == kind), key=lambda r: -r["score"]):
            right, all_ = right + r["right"], all_ + r["all"]
            if right >= precision * all_:
                thresholds[kind] = max(0.5, r["score"] - 0.005)
    return Judge(tuple(trees), tuple(sorted(thresholds.items())))


def fit_judge(spark: SparkSession, precision: float = 0.97) -> Judge:
    """Train the trees on the made-up examples and set the thresholds; done once for an application."""
    return _fitted(spark.sparkContext.applicationId, precision)


def added_spans(text: Column, usual: Column, judge: Judge, earlier: Column | None = None) -> Column:
    """Accepted candidates that overlap no usual span; of overlapping ones the longest, then the first, stays."""
    accepted = F.transform(
        F.filter(candidates(text, earlier), judge.accepts),
        lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"), c["match"].alias("match")),
    )

    def overlap(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    def before(a: Column, b: Column) -> Column:
        """Whether ``a`` is preferred to ``b``."""
        more = (a["end"] - a["start"]) - (b["end"] - b["start"])
        return (more > 0) | ((more == 0) & (a["start"] < b["start"]))

    free = F.filter(accepted, lambda c: ~F.exists(usual, lambda u: overlap(c, u)))
    return bound(free, lambda held: F.filter(held, lambda c: ~F.exists(held, lambda other: overlap(c, other) & before(other, c))))


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def in_order(spans: Column) -> Column:
    """Spans by kind, as listed in ``KINDS``, then by start."""
    return bound(spans, lambda held: F.concat(*(F.sort_array(of_kind(held, kind)) for kind in KINDS)))


def _pieces(text: Column) -> Column:
    """The text cut into pieces that no span crosses: (start, text, earlier), ``earlier`` being the end of the piece before."""
    texts = F.regexp_extract_all(text, F.lit(_PIECES), F.lit(0))
    none = F.array().cast("array<int>")

    def starts(lengths: Column, first: Column) -> Column:
        begin = F.struct(first.alias("at"), none.alias("starts"))
        return F.aggregate(
            lengths, begin, lambda done, n: F.struct((done["at"] + n).alias("at"), F.concat(done["starts"], F.array(done["at"])).alias("starts")), lambda done: done["starts"]
        )

    def placed(held: Column) -> Column:
        return F.zip_with(
            held,
            starts(F.transform(held, F.length), F.lit(0)),
            lambda piece, start: F.struct(start.alias("start"), piece.alias("text")),
        )

    def with_earlier(held: Column) -> Column:
        return F.transform(
            held,
            lambda piece, i: F.struct(
                piece["start"].alias("start"),
                piece["text"].alias("text"),
                F.when(i > 0, F.right(F.get(held, i - 1)["text"], F.lit(_CONTEXT))).otherwise("").alias("earlier"),
            ),
        )

    return bound(bound(texts, placed), with_earlier)


def find(docs: DataFrame, judge: Judge, text_col: str = "text", usual: str = "usual", spans: str = "spans", redacted: str | None = None) -> DataFrame:
    """``docs`` with the usual spans and all spans of each text, as arrays of (kind, start, end, match).

    Places count code points, the end is exclusive. A null text is searched as an empty one and
    has no spans. Spans of different kinds may overlap where two patterns fit. ``redacted`` names
    a column for the text with its spans replaced, as by ``redact``; a null text stays null.

    Spans are compared only within a piece of the text, so the time grows with the length of a
    text, not with its square. Only digits, points and blanks that run on without a line break,
    comma or word stay one piece.
    """

    def searched(piece: Column) -> Column:
        def both(base: Column) -> Column:
            return bound(
                F.concat(base, added_spans(piece["text"], base, judge, piece["earlier"])),
                lambda all_: F.struct(
                    _moved(base, piece["start"]).alias("usual"),
                    _moved(all_, piece["start"]).alias("spans"),
                    *([redact(piece["text"], all_).alias("redacted")] if redacted else []),
                ),
            )

        return bound(usual_spans(piece["text"]), both)

    def gathered(found: Column) -> Column:
        parts = [
            in_order(F.flatten(F.transform(found, lambda f: f["usual"]))).alias("usual"),
            in_order(F.flatten(F.transform(found, lambda f: f["spans"]))).alias("spans"),
        ]
        if redacted:
            parts.append(F.array_join(F.transform(found, lambda f: f["redacted"]), "").alias("redacted"))
        return F.struct(*parts)

    held = unused_name(docs, "_found")
    result = docs.withColumn(held, bound(F.transform(_pieces(F.coalesce(text_col, F.lit(""))), searched), gathered))
    columns = {usual: F.col(held)["usual"], spans: F.col(held)["spans"]}
    if redacted:
        columns[redacted] = F.when(F.col(text_col).isNotNull(), F.col(held)["redacted"])
    return result.withColumns(columns).drop(held)


def _moved(spans: Column, by: Column) -> Column:
    return F.transform(
        spans, lambda s: F.struct(s["kind"].alias("kind"), (s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["match"].alias("match"))
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind, as in ``[EMAIL]``; of overlapping spans the first gives the name."""
    by_place = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        fresh = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], fresh).otherwise(done["out"]).alias("out"))

    rebuilt = F.aggregate(by_place, begin, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)
