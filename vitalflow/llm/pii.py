"""Personal data in texts: fixed formats, and identifiers found by the words before them.

E-mail addresses, IP addresses, card numbers and phone numbers have formats that can be
checked. They serve as seeds: the two words before a seed form a lexical pattern. Patterns
and the identifiers that follow them form a graph, on which both are scored in turn: a
pattern by the share of its identifiers believed to be of a kind, an identifier by its
patterns. Confident patterns then mark identifiers that no format describes.

Formats are expressions over the text column. Patterns stay a table, however many there
are, and are joined to texts on the words before their possible identifiers.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.storage import all_columns, stored
from vitalflow.session import checkpointed

KINDS = ["email", "ip", "card", "phone"]

# Leftmost matches that don't overlap. A match may begin where characters of its own start
# class end before it, or right behind the match before (\G); possessive repeats (++) then
# keep the time linear in the text, as no other start or length could match instead.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?:\.|$)){4}$"

# What may be an identifier of unknown format: a run of non-space characters with four digits.
CANDIDATE = r"(?<!\S)(?=(?:[^\s0-9]*+[0-9]){4})\S*[A-Za-z0-9]"

# Matches of a text whose places are summed up at a time.
RUN = 256

# A pattern needs this many different seeds, whatever the number of texts.
MIN_SEEDS = 5
MIN_CONFIDENCE = 0.8
ROUNDS = 3


def _luhn(digits: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid_value(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(_IP_PARTS)
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str, valid: Callable[[Column], Column]) -> Column:
    """All valid matches in order: ``start`` and ``end`` in code points, ``value``, and the two words ``before``.

    Places are running sums. They are taken over runs of matches, as an array that grew by one
    match at a time would be copied as often as the text has matches.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    # The last two words of a gap are the first two of the reversed one, however long they are.
    before = lambda gap: F.regexp_replace(F.lower(F.reverse(
        F.regexp_extract(F.reverse(gap), r"^\s*(\S+\s+\S+)", 1))), r"\s+", " ")
    parts = F.zip_with(gaps, found, lambda gap, value: F.struct(
        F.length(gap).alias("gap"), value.alias("value"), F.length(value).alias("size"), valid(value).alias("valid"),
        F.when(valid(value), before(gap)).alias("before")))
    runs = F.transform(F.sequence(F.lit(0), F.floor(F.size(found) / RUN).cast("int")),
                       lambda i: F.slice(parts, i * RUN + 1, F.lit(RUN)))
    empty = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")

    def placed(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        match = F.struct(start.alias("start"), (start + part["size"]).alias("end"), part["value"].alias("value"),
                         part["before"].alias("before"))
        return F.struct((start + part["size"]).alias("at"),
                        F.when(part["valid"], F.concat(done["found"], F.array(match))).otherwise(done["found"]).alias("found"))

    finished = F.aggregate(
        runs, F.array(F.struct(F.lit(0).alias("at"), empty.alias("found"))),
        lambda done, run: F.concat(done, F.array(F.aggregate(
            run, F.struct(F.element_at(done, -1)["at"].alias("at"), empty.alias("found")), placed))))
    return F.flatten(F.transform(finished, lambda run: run["found"]))


def _of_kind(matches: Column, order: int) -> Column:
    return F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), m["value"].alias("value"),
        m["before"].alias("before")))


def formatted_spans(text: Column) -> Column:
    """Spans of known format, sorted by start and kind; ``order`` is the kind's place in ``KINDS``."""
    none = F.array().cast("array<struct<start:int,order:int,end:int,value:string,before:string>>")
    needs = {"email": "@", "ip": ".", "card": None, "phone": "+"}
    has_digit = text.rlike("[0-9]")
    each = []
    for order, kind in enumerate(KINDS):
        possible = has_digit if needs[kind] is None else text.contains(needs[kind])
        possible = possible if kind in ("email", "card") else possible & has_digit
        valid = _matches(text, PATTERNS[kind], partial(_valid_value, kind))
        each.append(F.when(possible, _of_kind(valid, order)).otherwise(none))
    return F.array_sort(F.concat(*each))


def _candidates(text: Column, spans: Column) -> Column:
    """Possible identifiers of unknown format that touch none of ``spans``."""
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    found = _matches(text, CANDIDATE, lambda value: F.lit(True))
    # Two uses of the spans also keep the optimiser from computing them anew for each match.
    apart = F.when(F.size(spans) == 0, found).otherwise(F.filter(found, lambda c: ~F.exists(
        spans, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))))
    return F.when(text.rlike("[0-9]"), apart).otherwise(none)


def _with_spans(docs: DataFrame, text_col: str) -> DataFrame:
    docs = docs.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))
    docs = docs.withColumn("_spans", formatted_spans(F.col("_text")))
    return docs.withColumn("_candidates", _candidates(F.col("_text"), F.col("_spans")))


def learnt_patterns(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(before, order)``: confident patterns (two lower-case words) and the place in ``KINDS`` of what follows them."""
    found = _with_spans(docs.select(text_col), text_col)
    # Spans of several kinds may start at one place, which counts once.
    starts = F.concat(F.array(F.lit(-1)), F.transform("_spans", lambda s: s["start"]))
    seed = F.zip_with("_spans", starts, lambda s, previous: F.struct(
        s["before"].alias("before"), s["value"].alias("value"), s["order"].alias("order"),
        F.when(s["start"] == previous, 0).otherwise(1).alias("places")))
    other = F.transform("_candidates", lambda c: F.struct(
        c["before"].alias("before"), c["value"].alias("value"), F.lit(None).cast("int").alias("order"), F.lit(1).alias("places")))
    links = stored(found.select(F.explode(F.concat(seed, other)).alias("link")).select("link.*")
                   .where("before <> ''").groupBy("before", "value", "order").agg(F.sum("places").alias("places")),
                   "pattern-links")

    seeds = links.where("order is not null")
    known = (seeds.groupBy("before", "order").agg(F.count("*").alias("seeds")).where(F.col("seeds") >= MIN_SEEDS))
    links = checkpointed(links.join(known.select("before").distinct(), "before", "left_semi"))
    values = links.groupBy("before").agg(F.count("*").alias("values"), F.sum("places").alias("places"))
    known = known.join(values, "before")
    scores = checkpointed(known.select("before", "order", (F.col("seeds") / F.col("values")).alias("score")))
    unknown = links.where("order is null").select("before", "value")
    for _ in range(ROUNDS):
        # An identifier is of a kind unless all its patterns are wrong about it.
        belief = unknown.join(scores, "before").groupBy("value", "order").agg(
            (1 - F.exp(F.sum(F.log1p(-F.least("score", F.lit(0.999)))))).alias("belief"))
        gained = unknown.join(belief, "value").groupBy("before", "order").agg(F.sum("belief").alias("gained"))
        scores = checkpointed(known.join(gained, ["before", "order"], "left").select(
            "before", "order", ((F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / F.col("values")).alias("score")))
    confident = stored(scores.where(F.col("score") >= MIN_CONFIDENCE).groupBy("before").agg(
        F.max_by("order", F.struct("score", -F.col("order"))).alias("order")), "confident-patterns")
    # A pattern must also be rare before anything else than identifiers.
    words = F.split(F.lower(F.trim(F.col(text_col))), r"\s+")
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
    uses = (docs.select(F.explode(pairs).alias("before")).join(confident.select("before"), "before")
            .groupBy("before").agg(F.count("*").alias("uses")))
    return stored(confident.join(uses, "before").join(values, "before")
                  .where(F.col("places") >= MIN_CONFIDENCE * F.col("uses")).select("before", "order"), "patterns")


def find_personal_data(docs: DataFrame, patterns: DataFrame | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``base_spans`` (known formats) and ``all_spans`` (also those that ``patterns`` mark).

    Spans are sorted by start, then kind, and hold ``start``, ``order`` (the place in ``KINDS``)
    and ``end``, in code points, the end exclusive. Null and empty texts have none.
    """
    found = _with_spans(docs, text_col)
    plain = lambda s: F.struct(s["start"].alias("start"), s["order"].alias("order"), s["end"].alias("end"))
    base = F.transform("_spans", plain)
    more = base
    if patterns is not None:
        # Texts with the same words before their candidates share a row of kinds.
        found = found.withColumn("_before", F.array_sort(F.array_distinct(F.transform("_candidates", lambda c: c["before"]))))
        kinds = stored(found.select("_before").distinct().select("_before", F.explode("_before").alias("before"))
                       .join(patterns, "before").groupBy("_before")
                       .agg(F.map_from_entries(F.collect_list(F.struct("before", "order"))).alias("_kinds")), "kinds-by-words")
        found = found.join(kinds, "_before", "left")
        marked = F.transform("_candidates", lambda c: F.struct(
            c["start"].alias("start"), F.col("_kinds")[c["before"]].alias("order"), c["end"].alias("end")))
        more = F.array_sort(F.concat(base, F.filter(marked, lambda m: m["order"].isNotNull())))
    return found.select(*all_columns(docs), base.alias("base_spans"), more.alias("all_spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["order"]], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first."""
    names = F.array(*(F.lit(f"<{kind}>") for kind in KINDS))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start,
        lambda done, s: F.when(s["start"] >= done["at"], F.struct(
            s["end"].alias("at"),
            F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), names[s["order"]]).alias("out")))
        .otherwise(F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out"))),
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))))


def counted(spans: Column, order: int) -> Column:
    """How many spans are of the kind at ``order`` in ``KINDS``."""
    return F.size(F.filter(spans, lambda s: s["order"] == order)).cast("long")
