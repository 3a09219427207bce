"""Personal data, and terms that give it away, found with Spark expressions only.

Direct identifiers (e-mail, IP address, payment card, phone) are found by
pattern and check. Removing them is not always enough: a term that stands in the
same documents and hardly anywhere else still tells who is meant. How much a
term t reveals of an entity e is their pointwise mutual information as a share
of what there is to know, ``PMI(e, t) / IC(e)``, with ``IC(e) = -log2 p(e)``. The
probabilities are shares of documents over the whole corpus; e and t meet in a
document that holds both, wherever they stand in it. One such document is
enough: most identifiers occur once, and a rare name beside one gives it away.
An entity that every document holds tells nothing, and nothing reveals it.

In documents that hold the entity, a term that reveals at least ``REMOVE`` is
removed and one that reveals at least ``GENERALISE`` is replaced by a general
word. Documents without personal data stay as they are.

Odd input: a null text is empty; a null id is reported as null; rows that repeat
are reported each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.scratch import Scratch
from ledgerline.operators.skew import broadcast_if_small

GENERALISE, REMOVE = 0.8, 0.95
BROADCAST_PAIRS = 200_000
#: Elements added up together, and lists into which the terms of a document are dealt for lookups.
BLOCK, LISTS = 256, 256

#: Patterns by kind, in order of report. A run of fitting characters is only tried from its start or from where
#: the last match ended (\\G), and never given back (++), so that long runs take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){11,}+",  # whole runs of digits, tried from their start only
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A cheap test that a text may hold a match at all.
HINTS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
REPLACEMENTS = {"email": "[email]", "ip": "[ip]", "card": "[card]", "phone": "[phone]", "term": "[term]", "removed": ""}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _sums(steps: Column, start: Column) -> Column:
    """``start`` plus the sum of all elements up to each one."""
    return F.aggregate(steps, F.struct(start.alias("sum"), F.array().cast("array<int>").alias("sums")), lambda acc, v: F.struct(
        (acc["sum"] + v).alias("sum"), F.array_append(acc["sums"], acc["sum"] + v).alias("sums")))["sums"]


def _running_sums(steps: Column) -> Column:
    """The sum of all elements up to each one, block by block, so that no long array is copied for every element."""
    def by_block(blocks: Column) -> Column:
        totals = _sums(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda a, v: a + v)), F.lit(0))
        return F.flatten(F.zip_with(blocks, F.slice(F.array_prepend(totals, F.lit(0)), F.lit(1), F.size(blocks)), _sums))

    numbers = F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / BLOCK).cast("int"))
    return F.when(F.size(steps) <= BLOCK, _sums(steps, F.lit(0))).otherwise(
        _let(F.transform(numbers, lambda b: F.slice(steps, b * BLOCK + 1, F.lit(BLOCK))), by_block))


def _spans(text: Column, pattern: str) -> Column:
    """(start, end, value) of every match, in characters: the gaps between matches tell where each one stands."""
    def placed(found: Column) -> Column:
        steps = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found, lambda gap, value: F.length(gap) + F.length(value))
        return F.zip_with(found, _let(steps, _running_sums), lambda value, end: F.struct(
            (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")))

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(none))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    places = F.sequence(F.lit(1), F.length(digits))
    doubled = F.transform(places, lambda i: F.substring(digits, -i, F.lit(1)).cast("int") * (F.lit(2) - i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.ltrim(p, F.lit("0")))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        digits = _digits(value)
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _of_kind(text: Column, rank: int, kind: str) -> Column:
    """The checked identifiers of one kind."""
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    hint = F.contains(text, F.lit(HINTS[kind])) if HINTS[kind] else F.lit(True)
    valid = F.filter(_spans(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
    return F.transform(F.coalesce(F.when(hint, valid), none), lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value")))


def personal_data(text: Column) -> Column:
    """All direct identifiers of a text: an array of (start, rank, end, kind, value), sorted."""
    return F.sort_array(F.concat(*[_of_kind(text, rank, kind) for rank, kind in enumerate(PATTERNS)]))


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{3,}+"), F.lit(0)))


def _list_of(term: Column) -> Column:
    return F.pmod(F.hash(term), F.lit(LISTS))


def _terms(text: Column) -> Column:
    """The words outside identifiers, of which only e-mail addresses hold letters."""
    return _words(F.when(F.contains(text, F.lit(HINTS["email"])), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text))


def revealing_terms(scratch: Scratch, docs: DataFrame, found: DataFrame) -> DataFrame:
    """(_row, _terms): the terms of each document that reveal an entity in it, with how each is treated."""
    total = docs.count()

    def reveals(share: float, with_both: Column, with_entity: Column) -> Column:
        return F.log2(with_both * total / with_entity / F.col("with_term")) >= share * F.log2(total / with_entity)

    held = found.select("_row", F.explode(F.array_distinct(F.transform("spans", lambda s: F.lower(s["value"])))).alias("value"))
    # Identifiers that stand in the same documents are one entity, so a page with thousands of addresses has few.
    entities = held.groupBy("value").agg(F.count("*").alias("with_entity"), F.bit_xor(F.xxhash64("_row")).alias("entity")).where(F.col("with_entity") < total)
    own = held.join(broadcast_if_small(entities, BROADCAST_PAIRS), "value").groupBy("_row").agg(F.collect_set(F.struct("entity", "with_entity")).alias("own"))
    # A term reveals most when it stands in every document of the entity; one too common even then is not paired.
    most = F.lit(entities.agg(F.max("with_entity")).first()[0]).cast("long")
    rare = (docs.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
            .where(reveals(GENERALISE, most, most)))
    met = scratch.keep(found.select("_row", F.explode(_terms(F.col("text"))).alias("term")).join(rare, "term").join(own, "_row")
                       .select("_row", "term", "with_term", F.inline("own"))
                       .where(reveals(GENERALISE, F.col("with_entity"), F.col("with_entity"))), "met_terms")
    both = met.groupBy("entity", "term", "with_entity", "with_term").agg(F.count("*").alias("with_both"))
    treated = F.when(reveals(REMOVE, F.col("with_both"), F.col("with_entity")), "removed").otherwise("term")
    risky = scratch.keep(both.where(reveals(GENERALISE, F.col("with_both"), F.col("with_entity")))
                         .select("entity", "term", treated.alias("kind")), "revealing_terms")
    return (met.join(broadcast_if_small(risky, BROADCAST_PAIRS), ["entity", "term"])
            .groupBy("_row").agg(F.collect_set(F.struct("term", "kind")).alias("_terms")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans`` (start, rank, end, kind, value) of identifiers and of terms that reveal them.

    ``text`` is given where there are spans; elsewhere there is nothing to replace, and it is null.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = scratch.keep(texts.withColumn("spans", personal_data(F.col("text"))).withColumn("_row", F.monotonically_increasing_id())
                        .withColumn("text", F.when(F.size("spans") > 0, F.col("text"))), "personal_data")
    found = rows.where("size(spans) > 0")
    own = revealing_terms(scratch, texts, found)
    # E-mail addresses are matched as well, so that no term is found inside one.
    words = _spans(F.col("text"), PATTERNS["email"] + r"|\p{L}{3,}+")
    lists = F.transform(F.sequence(F.lit(0), F.lit(LISTS - 1)), lambda k: F.filter("_terms", lambda t: _list_of(t["term"]) == k))
    treated = _let(lists, lambda lists: F.transform(words, lambda s: F.struct(s.alias("at"), _let(F.lower(s["value"]), lambda word: F.get(F.filter(
        F.get(lists, _list_of(word)), lambda t: t["term"] == word), F.lit(0))["kind"]).alias("kind"))))
    added = F.transform(F.filter(treated, lambda s: s["kind"].isNotNull()), lambda s: F.struct(
        s["at"]["start"].alias("start"), F.lit(len(PATTERNS)).alias("rank"), s["at"]["end"].alias("end"), s["kind"].alias("kind"), s["at"]["value"].alias("value")))
    return rows.join(own, "_row", "left").select("doc_id", "text", F.when(
        F.col("_terms").isNull(), F.col("spans")).otherwise(F.sort_array(F.concat("spans", added))).alias("spans"))


def sanitise(text: Column, spans: Column) -> Column:
    """The text with every span replaced by the general word for its kind; overlapping spans are replaced once."""
    general = F.create_map(*[F.lit(x) for pair in REPLACEMENTS.items() for x in pair])
    walked = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), lambda acc, s: F.when(s["start"] < acc["at"], F.struct(
        F.greatest(acc["at"], s["end"]).alias("at"), acc["out"].alias("out"))).otherwise(F.struct(
            s["end"].alias("at"), F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), general[s["kind"]]).alias("out"))))
    return F.concat(walked["out"], F.substring(text, walked["at"] + 1, F.length(text)))


def span_digests(found: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the direct identifiers' places, and all places as text."""
    base = F.filter("spans", lambda s: s["rank"] < len(PATTERNS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, PATTERNS),
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
