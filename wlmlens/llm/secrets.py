"""Secrets in texts, judged by who owns them across the corpus.

Three kinds of span are secrets by their shape alone (``PATTERNS``).  A fourth, any long
random-looking word, would flag too much by itself.  Every candidate value is therefore counted
over the whole corpus: a value that several owners publish is a copied example, one
that a single owner has looks like a live credential.

Everything runs on built-in functions.  Positions come from the lengths of the text
between matches, so no text is copied to find them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wlmlens.llm.rows import read_table
from wlmlens.session import stored

#: kind: pattern, group that must have a least length, that length
PATTERNS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "random": (r"[A-Za-z0-9_-]{20,}", 0, 20),
}
KINDS = list(PATTERNS)
#: What a ``random`` word must hold besides its length: both cases and two digits.
MIXED = r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9].*[0-9])"

_SPANS = "array<struct<start:int,kind:int,end:int,value:bigint>>"


def _once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine, block: int = 128) -> Column:
    """For an array of whole numbers of 0 or more: what ``combine`` (a sum or maximum) gives from its start to each item.

    Blocks are folded one by one and then shifted by what lies before them, since adding the results
    to one growing array would copy it for every item.
    """

    def fold(items: Column, item) -> Column:
        add = lambda so_far, x: F.array_append(so_far, combine(F.element_at(so_far, -1), item(x)))
        return F.aggregate(items, F.array(F.lit(0)), add)

    def shifted(folded: Column) -> Column:
        before = fold(folded, lambda f: F.element_at(f, -1))
        move = lambda b: F.transform(
            folded, lambda f, k: F.transform(F.slice(f, 2, block), lambda x: combine(x, F.get(b, k)))
        )
        return F.flatten(_once(before, move))

    def blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(block))
        return F.transform(starts, lambda k: fold(F.slice(items, k, block), lambda x: x))

    return _once(values, lambda v: _once(blocks(v), shifted))


def _matches(text: Column, kind: str) -> Column:
    """The spans of one kind, left to right, each with a hash of its value."""
    pattern, group, least = PATTERNS[kind]
    all_of = lambda g: F.regexp_extract_all(text, F.lit(pattern), F.lit(g))
    columns = [F.transform(F.split(text, pattern, -1), F.length).alias("gap"), all_of(0).alias("match")]
    if group:
        columns.append(all_of(group).alias("value"))
    value = lambda m: m["value" if group else "match"]

    def secret(span: Column) -> Column:
        long_enough = F.length(value(span["m"])) >= least
        return long_enough & value(span["m"]).rlike(MIXED) if kind == "random" else long_enough

    def spans(found: Column) -> Column:
        ends = running(F.transform(found, lambda m: m["gap"] + F.length(m["match"])), lambda x, y: x + y)
        placed = F.zip_with(found, ends, lambda m, end: F.struct(m.alias("m"), end.alias("end")))
        return F.transform(
            F.filter(placed, secret),
            lambda s: F.struct(
                (s["end"] - F.length(s["m"]["match"])).alias("start"),
                F.lit(KINDS.index(kind)).alias("kind"),
                s["end"].alias("end"),
                F.xxhash64(value(s["m"])).alias("value"),
            ),
        )

    found = F.filter(F.arrays_zip(*columns), lambda m: m["match"].isNotNull())
    return F.when(text.rlike(pattern), _once(found, spans).cast(_SPANS)).otherwise(F.array().cast(_SPANS))


def candidate_spans(text: Column) -> Column:
    """All candidate spans of a text by start, then kind; ``random`` ones only where no other lies."""
    shaped = F.concat(*[_matches(text, k) for k in KINDS[:-1]])
    # a random word needs a digit beside letters, which most texts lack
    others = F.when(text.rlike("[0-9]"), _matches(text, "random")).otherwise(F.array().cast(_SPANS))
    by_shape = lambda s: s["kind"] < len(KINDS) - 1

    def apart(spans: Column) -> Column:
        # random words don't overlap each other, so the next span tells of all later ones
        reach = running(F.transform(spans, lambda s: F.when(by_shape(s), s["end"]).otherwise(0)), F.greatest)
        free = lambda s, k, r: (F.get(r, k) <= s["start"]) & (F.coalesce(F.get(spans, k + 1)["start"], s["end"]) >= s["end"])
        return _once(reach, lambda r: F.filter(spans, lambda s, k: by_shape(s) | free(s, k, r)))

    return _once(F.array_sort(F.concat(shaped, others)), lambda s: F.when(F.size(s) > 0, apart(s)).otherwise(s))


def copied_values(candidates: DataFrame, copied_by: int) -> DataFrame:
    """Values (column ``value``) that at least ``copied_by`` distinct owners have.

    Repositories are counted per owner first, so a value copied very often is
    aggregated before it is shuffled.
    """
    per_owner = (
        candidates.select("value", "owner", "repository").distinct()
        .groupBy("value", "owner").agg(F.count("repository").alias("repositories"))
    )
    return (
        per_owner.groupBy("value")
        .agg(F.count("owner").alias("owners"), F.sum("repositories").alias("repositories"))
        .where(F.col("owners") >= copied_by)
    )


def _judged(found: DataFrame, copied_by: int) -> DataFrame:
    """``found`` with only the live ones of its ``spans``, and the hashes of its ``copied`` values."""
    values = found.select("row", "owner", "repository", F.explode("spans.value").alias("value"))
    copied = (
        values.join(copied_values(values, copied_by), "value")
        .groupBy("row").agg(F.collect_set("value").alias("copied"))
    )
    none = F.array().cast("array<bigint>")
    live = lambda s: (s["kind"] < len(KINDS) - 1) | ~F.array_contains("copied", s["value"])
    return (
        found.join(copied, "row", "left")
        .withColumn("copied", F.coalesce("copied", none))
        .withColumn("spans", F.filter("spans", live))
    )


def locate_secrets(
    documents: DataFrame, owner: str = "source", repository: str = "doc_id", copied_by: int = 3
) -> DataFrame:
    """Per document its secrets, as spans ``(start, kind, end, value)`` in code points.

    ``spans``: every span of the kinds ``assign``, ``access`` and ``hex``, and ``random`` words
    that fewer than ``copied_by`` owners have.  ``copied``: hashes of this
    document's values that at least so many owners have, which are examples rather than
    live credentials.

    NULL and empty texts have no spans.  Unknown owners and repositories aren't counted.
    Repeated rows each give a row.  An empty table gives no rows.
    """
    found = stored(
        documents.select(
            "doc_id",
            F.col(owner).cast("string").alias("owner"),
            F.col(repository).cast("string").alias("repository"),
            candidate_spans(_text()).alias("spans"),
        ).withColumn("row", F.monotonically_increasing_id()),
        "secrets",
    )
    return _judged(found, copied_by).select("doc_id", "spans", "copied")


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _masked(text: Column, spans: Column, mask: str, block: int = 4096) -> Column:
    """``text`` with ``mask`` in place of its spans; overlapping ones become one mask.

    What lies between the spans is taken from blocks of the text, since finding a place takes
    time in proportion to all that is before it.
    """

    def between(blocks: Column, start: Column, end: Column) -> Column:
        first, last = (F.floor(x / block).cast("int") for x in (start, end))
        inside = F.get(blocks, first).substr(start % block + 1, end - start)
        rest = F.concat(
            F.array_join(F.slice(blocks, first + 2, F.greatest(last - first - 1, F.lit(0))), ""),
            F.coalesce(F.get(blocks, last).substr(F.lit(1), end % block), F.lit("")),
        )
        return F.coalesce(F.when(first == last, inside).otherwise(F.concat(inside, rest)), F.lit(""))

    def kept(blocks: Column, reach: Column) -> Column:
        before = lambda k: F.when(k == 0, 0).otherwise(F.get(reach, k - 1))
        gaps = F.transform(spans, lambda s, k: F.struct(before(k).alias("start"), s["start"].alias("end")))
        tail = F.struct(F.element_at(reach, -1).alias("start"), F.length(text).alias("end"))
        pieces = F.filter(F.array_append(gaps, tail), lambda g: g["start"] <= g["end"])
        return F.array_join(F.transform(pieces, lambda g: between(blocks, g["start"], g["end"])), mask)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block}}}"), F.lit(0))
    reach = running(F.transform(spans, lambda s: s["end"]), F.greatest)
    return _once(blocks, lambda b: _once(reach, lambda r: kept(b, r)))


def mask_secrets(
    documents: DataFrame, mask: str = "[secret]", owner: str = "source", repository: str = "doc_id", copied_by: int = 3
) -> DataFrame:
    """``documents`` with every secret that ``locate_secrets`` reports replaced by ``mask``.

    Overlapping spans become one mask.  Rows and other columns stay as they are, NULL and empty texts too;
    texts without a candidate are neither stored nor shuffled.
    """
    spans = candidate_spans(_text())
    found = stored(
        documents.select(
            F.struct(*documents.columns).alias("document"),
            F.col(owner).cast("string").alias("owner"),
            F.col(repository).cast("string").alias("repository"),
            spans.alias("spans"),
        ).where(F.size("spans") > 0).withColumn("row", F.monotonically_increasing_id()),
        "secrets",
    )
    live = _judged(found.drop("document"), copied_by).where(F.size("spans") > 0).select("row", F.col("spans").alias("live"))
    changed = (
        found.join(live, "row", "left").select("document.*", "live")
        .withColumn("text", F.when(F.col("live").isNull(), F.col("text")).otherwise(_masked(F.col("text"), F.col("live"), mask)))
        .select(*documents.columns)
    )
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return documents.where(F.size(spans) == 0).union(changed)


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    return F.concat_ws(",", F.transform(spans, one))


def document_secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every row of ``documents``: counts per kind, spans, and how many are copied examples."""
    found = locate_secrets(read_table(spark, folder, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    shaped = F.filter("spans", lambda s: s["kind"] < len(KINDS) - 1)
    return found.select(
        "doc_id",
        *[of(kind) for kind in KINDS],
        F.sha2(_listed(shaped), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: F.array_contains("copied", s["value"]))).cast("long").alias("n_copied"),
    )
