"""Secrets in texts, told apart by who else in the corpus holds the same value.

Patterns find candidates in every text: assignments to names such as
``password``, access keys, long hexadecimal runs and opaque mixed tokens.  The
hashes of their values are then counted over the whole corpus by distinct
repositories and owners.  A value that many owners hold, or a single one in many
repositories, is a copied example; one in few places looks like a live credential.

Everything here is DataFrame expressions; values leave a row only as hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import whole_text
from ledgerflow.session import materialize

#: Candidates by kind: pattern, group that holds the value, its least length.
ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12)
ACCESS = (r"AKIA[A-Z0-9]+", 0, 18)
HEX = (r"[0-9a-f]{16,}", 0, 16)
OPAQUE = (r"[A-Za-z0-9_-]{20,}", 0, 20)
#: Changes between letter cases and digits inside a token, other than a capital that begins a word.
CHANGE = "[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])"
WORD = "[A-Za-z][a-z]{2,}"
KINDS = ("assign", "access", "hex", "opaque")

#: From this many distinct owners or repositories on, a value counts as a widely copied example.
SHARED_OWNERS = 3
SHARED_REPOSITORIES = 20

#: Matches that are gathered at a time.
CHUNK = 256

REDACTED = "[REDACTED]"

_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def chunks(items: Column) -> Column:
    """An array cut into arrays of at most ``CHUNK`` items."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / CHUNK).cast("int")),
                       lambda i: F.slice(items, i * CHUNK + 1, CHUNK))


def spans(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost, non-overlapping matches with their places in code points.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the places.  Matches with too short a value are dropped.
    An array is copied when something is added to it; matches are therefore
    gathered in chunks, and the time grows in proportion to their number.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))

    def place(state: Column, part: Column) -> Column:
        start = state["end"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        value = F.regexp_extract(part["found"], pattern, group)
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), value.alias("value"))
        keep = F.length(value) >= least
        return F.struct(end.alias("end"), F.when(keep, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    def place_chunk(state: Column, chunk: Column) -> Column:
        first = F.struct(state["end"].alias("end"), F.array().cast(_SPANS).alias("spans"))
        return once(F.aggregate(chunk, first, place), lambda placed: F.struct(
            placed["end"].alias("end"), F.concat(state["chunks"], F.array(placed["spans"])).alias("chunks")))

    first = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{_SPANS}>").alias("chunks"))
    return F.when(text.rlike(pattern), once(parts, lambda found: F.aggregate(
        chunks(found), first, place_chunk, lambda s: F.flatten(s["chunks"])))).otherwise(F.array().cast(_SPANS))


def looks_random(value: Column) -> Column:
    """Whether a token is unlike a slug or an identifier, which are put together from words and numbers.

    Random characters change between cases and digits at almost every second
    place, and few of them happen to form words.
    """
    wordless = F.length(F.regexp_replace(value, WORD, ""))
    return (F.regexp_count(value, F.lit(CHANGE)) * 4 >= F.length(value)) & (wordless * 5 > F.length(value) * 2)


def candidates(text: Column) -> Column:
    """All candidate spans of a text by place, then kind.

    Opaque tokens need a digit and letters of both cases, look random, and lie
    outside the spans of the other kinds.
    """
    named = F.concat(*(spans(text, i, *rule) for i, rule in enumerate((ASSIGN, ACCESS, HEX))))
    mixed = F.filter(spans(text, 3, *OPAQUE), lambda s: (
        s["value"].rlike("[0-9]") & s["value"].rlike("[A-Z]") & s["value"].rlike("[a-z]") & looks_random(s["value"])
        & ~F.exists(named, lambda n: (n["start"] < s["end"]) & (s["start"] < n["end"]))))
    return F.array_sort(F.concat(named, mixed))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 owner_col: str = "source", repository_col: str = "doc_id",
                 shared_owners: int = SHARED_OWNERS, shared_repositories: int = SHARED_REPOSITORIES) -> DataFrame:
    """One row per text: ``doc_id, text_hash, spans``.

    ``spans`` is an array of ``start, kind, end, shared, owners, repositories``,
    in code points with the end exclusive; ``kind`` indexes ``KINDS``; ``owners``
    and ``repositories`` hold the value, and ``shared`` tells whether either
    number reaches its limit.  Opaque tokens that are shared are ordinary names
    and are left out.  NULL texts count as empty,
    unknown owners as one owner, and repeated rows stay repeated.
    """
    text = whole_text(text_col)
    found = candidates(text)
    hashed = F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
        F.sha2(s["value"], 256).alias("hash")))
    scanned = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.col(repository_col).cast("string").alias("repository"), hashed.alias("found")), "secret-candidates")
    held = scanned.select("row", "owner", "repository", F.explode("found").alias("span"))
    spread = (held.select("span.hash", "owner", "repository").distinct()
              .groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("repositories"))
              .groupBy("hash").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories")))
    shared = (F.col("owners") >= shared_owners) | (F.col("repositories") >= shared_repositories)
    told = (held.withColumn("hash", F.col("span.hash")).join(spread, "hash")
            .select("row", F.struct("span.start", "span.kind", "span.end", shared.alias("shared"),
                                    "owners", "repositories").alias("span"))
            .where(f"span.kind < {KINDS.index('opaque')} OR NOT span.shared")
            .groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("spans")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,shared:boolean,owners:bigint,repositories:bigint>>")
    return (scanned.select("row", "doc_id", "text_hash").join(told, "row", "left")
            .select("doc_id", "text_hash", F.coalesce("spans", none).alias("spans")))


def span_list(found: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, found: Column) -> Column:
    """The text with every span that is not shared replaced by a mark.

    Finding a place in a text means walking there from its start.  The text is
    therefore cut once per chunk of spans, and each span within its own piece.
    """
    def cut_chunk(state: Column, chunk: Column) -> Column:
        base, upto = state["end"], F.greatest(state["end"], F.array_max(F.transform(chunk, lambda s: s["end"])))

        def cut(piece: Column) -> Column:
            def mark(inner: Column, span: Column) -> Column:
                gap = F.substring(piece, inner["end"] - base + 1, span["start"] - inner["end"])
                new = F.when(span["start"] >= inner["end"], F.concat(gap, F.lit(REDACTED))).otherwise(F.lit(""))
                return F.struct(F.greatest(inner["end"], span["end"]).alias("end"), F.concat(inner["text"], new).alias("text"))

            return F.aggregate(chunk, F.struct(base.alias("end"), F.lit("").alias("text")), mark, lambda s: s["text"])

        return F.struct(upto.alias("end"), F.concat(state["pieces"], F.array(
            once(F.substring(text, base + 1, upto - base), cut))).alias("pieces"))

    def cleaned(live: Column) -> Column:
        first = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("pieces"))
        return F.when(F.size(live) == 0, text).otherwise(F.aggregate(chunks(live), first, cut_chunk, lambda s: F.concat(
            F.array_join(s["pieces"], ""), F.substring(text, s["end"] + 1, F.length(text)))))

    return once(F.filter(found, lambda s: ~s["shared"]), cleaned)


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   **options) -> DataFrame:
    """``docs`` with owner-specific credentials replaced in the text; no row is dropped.

    NULL texts stay NULL, and rows that repeat an id or a text are treated alike.
    Other columns are returned as they are, whatever their names.
    """
    found = (scan_secrets(docs, id_col, text_col, **options)
             .where(F.exists("spans", lambda s: ~s["shared"])).dropDuplicates(["doc_id", "text_hash"]))
    whole = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.xxhash64(whole_text(text_col)).alias("hash"))
    joined = whole.join(found, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left")
    text = F.col("doc").getField(text_col)
    cleaned = F.when(F.col("spans").isNull(), text).otherwise(redact(text, F.col("spans")))
    return joined.select(F.col("doc").withField(text_col, cleaned).alias("doc")).select("doc.*")
