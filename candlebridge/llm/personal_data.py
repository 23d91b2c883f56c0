"""Personal data in texts: patterns, and what their contexts lead to.

E-mail and IP addresses, card and phone numbers are found by patterns and
checks.  They are the seeds of a bootstrap over the graph of contexts (the two
words before) and instances: a context is trusted by the share of its instances
that are, and an instance by its best context; after a few rounds, instances
that trusted contexts name are added, whatever their shape.  So a card number
with a wrong digit is found where card numbers stand, and a phone number without
a country code where phone numbers do.  All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlebridge.llm.common import saved

#: The kinds, in the order that breaks ties, and how each looks.  Possessive
#: quantifiers keep the matcher from recursing on long runs of digits.  E-mail and
#: IP addresses begin where a run of their characters does (or the last match
#: ended, ``\\G``): whether one matches depends on the end of the run alone.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Other words that may turn out to be identifiers: with a digit, six characters or more.
CANDIDATE = r"(?<!\S)(?=\S*[0-9])[A-Za-z0-9+(][\w.@+()-]{4,}[\w)]"
_PART = r"(?=\S*[0-9])[A-Za-z0-9+(](?:[\w.@+()-]*[\w)])?"
#: Several words with digits, which may be one identifier written with spaces.
SPACED = rf"(?<!\S){_PART}(?: {_PART})++"
#: Two words before a match that are longer than this together stand as their digest.
LONG_CONTEXT = 80


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _last_words(text: Column) -> Column:
    """The last two words of ``text`` with the white space around them; long ones as a digest."""
    # Searched from the end, so that the work follows the length of the text.
    words = F.reverse(F.regexp_extract(F.reverse(text), r"^\s*+\S*+\s*+\S*+", 0))
    digest = lambda w: F.concat(F.md5(w.cast("binary")), F.right(w, F.lit(1)))
    return _let(words, lambda w: F.when(F.length(w) > LONG_CONTEXT, digest(w)).otherwise(w))


def _matches(text: Column, pattern: str, valid=lambda value: F.lit(True)) -> Column:
    """The valid matches in ``text`` as structs of ``start``, ``end``, ``value`` and the last words ``before``."""
    # What lies between the matches has their positions.
    found = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    empty = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")

    def place(state: Column, match: Column) -> Column:
        value, start = match["value"], state["at"] + F.length(match["before"])
        end = start + F.length(value)

        def kept(before: Column) -> Column:
            span = F.struct(start.alias("start"), end.alias("end"), value.alias("value"), before.alias("before"))
            spans = F.when(valid(value), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
            # A match is part of the text before the next one.
            return F.struct(end.alias("at"), F.concat(before, value).alias("tail"), spans.alias("spans"))

        return _let(_last_words(F.concat(state["tail"], match["before"])), kept)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), empty.alias("spans"))
    spans = F.aggregate(F.filter(found, lambda m: m["value"].isNotNull()), start, place, lambda s: s["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(empty)


def pattern_spans(text: Column) -> Column:
    """The valid matches of all kinds, as structs of ``start``, ``rank`` (of the kind), ``end``, ``value`` and ``before``."""

    def of_kind(rank: int, kind: str) -> Column:
        return F.transform(_matches(text, KINDS[kind], lambda v: _valid(kind, v)), lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"),
            m["value"].alias("value"), m["before"].alias("before"),
        ))

    kinds = [of_kind(rank, kind) for rank, kind in enumerate(KINDS)]
    return F.array_sort(F.concat(*kinds))


def _named(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def _count(rank: int) -> Column:
    return F.size(F.filter("found", lambda s: s["rank"] == rank)).cast("long")


def _context(before: Column) -> Column:
    """The last two words of ``before``, or its only one, in lower case and with 9 for any number; null without words."""
    words = F.regexp_extract(before, r"^\s*+((?:\S++\s++)?\S++)\s++$", 1)
    return F.when(words != "", F.regexp_replace(F.lower(words), "[0-9]++", "9"))


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _others(found: Column, words: Column, spaced: Column) -> Column:
    """The candidates beside ``found``: spaced ones whole, or their words where a part is found already."""
    taken = lambda o: F.exists(found, lambda s: _overlap(o, s))
    whole = F.filter(spaced, lambda o: ~taken(o) & (F.length(o["value"]) >= 6))
    return F.concat(whole, F.filter(words, lambda o: ~taken(o) & ~F.exists(whole, lambda s: _overlap(o, s))))


def discovered(seeds: DataFrame, others: DataFrame, rounds: int = 3, least: float = 0.8, support: int = 3) -> DataFrame:
    """The rows of ``others`` that trusted contexts name, with the ``rank`` of their kind.

    Both have ``row``, ``start``, ``end``, ``value`` and ``before``, and seeds a
    ``rank``.  A context needs ``support`` different trusted instances.
    """
    seen = saved(
        seeds.select("row", "start", "end", "value", "before", "rank")
        .unionByName(others.select("row", "start", "end", "value", "before", F.lit(None).cast("int").alias("rank")))
        .select("row", "start", "end", "value", "rank", _context(F.col("before")).alias("context"))
        .filter("context is not null"), "occurrences",
    )
    graph = saved(seen.groupBy("context", "value").agg(F.max("rank").alias("seed")), "graph")
    trusted = graph.select("value", F.col("seed").alias("rank"), F.lit(1.0).alias("trust")).filter("rank is not null").distinct()
    for _ in range(rounds):
        edges = graph.join(trusted, "value", "left")
        contexts = (
            edges.groupBy("context")
            .agg((F.sum(F.coalesce("trust", F.lit(0.0))) / F.count("*")).alias("confidence"), F.count("trust").alias("known"), F.mode("rank", True).alias("rank"))
            .filter((F.col("known") >= support) & (F.col("confidence") >= least))
        )
        found = graph.filter("seed is null").join(contexts, "context").groupBy("value").agg(
            F.max("rank").alias("rank"), F.max("confidence").alias("trust")
        )
        seeds_again = graph.filter("seed is not null").select("value", F.col("seed").alias("rank"), F.lit(1.0).alias("trust"))
        trusted = saved(seeds_again.unionByName(found).groupBy("value").agg(F.max("rank").alias("rank"), F.max("trust").alias("trust")), "trusted")
    return seen.filter("rank is null").drop("rank").join(trusted, "value").select("row", "start", "rank", "end")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in each whole text, in code points with exclusive ends.

    Null texts count as empty.  Returns the id column, ``found`` (structs of
    ``start``, ``rank``, ``end``, ``value`` and ``before``, by patterns), the
    number of each kind among them (``n_email`` and so on), ``found_text`` and
    ``spans``: those and the discovered ones as ``kind:start:end``, joined by commas.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    suspects = {name: F.when(text.rlike("[0-9]"), _matches(text, p)) for name, p in (("words", CANDIDATE), ("spaced", SPACED))}
    rows = saved(
        docs.select(
            F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
            pattern_spans(text).alias("found"), *[c.alias(name) for name, c in suspects.items()],
        ), "spans",
    )
    seeds = rows.select("row", F.inline("found"))
    free = _others(F.col("found"), F.col("words"), F.col("spaced"))
    added = discovered(seeds, rows.select("row", F.inline(free))).groupBy("row").agg(
        F.collect_set(F.struct("start", "rank", "end")).alias("added")
    )
    plain = F.transform("found", lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end")))
    return rows.join(added, "row", "left").select(
        F.col("id").alias(id_col),
        *[_count(rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS)],
        _named(plain).alias("found_text"),
        _named(F.concat(plain, F.coalesce("added", F.array().cast("array<struct<start:int,rank:int,end:int>>")))).alias("spans"),
    )
