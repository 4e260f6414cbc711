"""Secret scans that link the parts of a credential.

Three kinds of secrets are reported wherever they occur: ``assign`` (a password
or key with its value), ``access`` (a cloud access id) and ``hex`` (a long
hexadecimal run).  Other parts are weak evidence alone: a mixed run of letters
and digits, an account name, an address.  They are reported as ``secret``,
``account`` and ``endpoint`` only if complementary parts lie within
:data:`SCOPE` characters:

* ``secret`` next to an access id, or next to both an account and an endpoint,
  unless it is the value of an ``assign``;
* ``account`` next to both a secret of any kind and an endpoint;
* ``endpoint`` next to both a secret of any kind and an account or access id.

Parts are joined by intervals: each document is cut into cells as long as the
scope, and a cell passes on just its first and last part of a kind to its
neighbours.  The join so grows with the number of parts, not of pairs.

Null and empty texts have no spans.  Positions count characters from 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.texts import read_table, stored

SCOPE = 300
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "secret", "account", "endpoint")
# What each kind looks like and, where the pattern alone doesn't decide, what a match must contain.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "secret": r"""(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{24,}={0,2}""",
    "account": r"""(?i)(user|username|login|client_id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
    "endpoint": r"""(?i)\b[a-z][a-z0-9+.]{1,15}://[^\s"'<>]{4,}|\b[0-9]{1,3}(\.[0-9]{1,3}){3}\b""",
}


def sufficient(kind: str, match: Column) -> Column:
    """Whether a match counts; one that does not still keeps its place in the text."""
    if kind == "assign":
        return F.length(F.regexp_extract(match, PATTERNS["assign"], 2)) >= 12
    if kind == "secret":
        return match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("[0-9]")
    return F.lit(True)


def matches(kind: str, text: str) -> Column:
    """All matches of a kind in order: length of the text before since the last match, own length, whether it counts."""
    found = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    gaps = F.transform(F.split(text, PATTERNS[kind], -1), F.length)
    own = F.transform(found, lambda m: F.struct(F.length(m).alias("length"), sufficient(kind, m).alias("counts")))
    return F.when(F.size(found) > 0, F.struct(
        F.lit(kind).alias("kind"), F.arrays_zip(gaps.alias("gap"), own.alias("own")).alias("matches")))


def credential_parts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Number the documents' rows and find every part: (row, id) and (row, kind, start, end)."""
    found = stored(documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.filter(F.array(*[matches(kind, text_col) for kind in KINDS]), lambda m: m.isNotNull()).alias("found")),
        "credentials")
    ends = F.sum(F.col("m.gap") + F.coalesce("m.own.length", F.lit(0))).over(
        Window.partitionBy("row", "kind").orderBy("place"))
    parts = (found.select("row", F.explode("found").alias("f")).select("row", "f.kind", F.posexplode("f.matches").alias("place", "m"))
             .withColumn("end", ends).where("m.own.counts")
             .select("row", "kind", (F.col("end") - F.col("m.own.length")).alias("start"), "end"))
    return found.select("row", "id"), stored(without_assigned(parts), "credential-parts")


def without_assigned(parts: DataFrame) -> DataFrame:
    """Leave out each ``secret`` that overlaps an ``assign``."""
    assign, secret = F.col("kind") == "assign", F.col("kind") == "secret"
    # of the assigns that start before a secret ends, the last one reaches furthest
    before = Window.partitionBy("row").orderBy(F.when(secret, F.col("end")).otherwise(F.col("start")), assign)
    return (parts.withColumn("assigned", F.coalesce(F.max(F.when(assign, F.col("end"))).over(before), F.lit(0)))
            .where(~secret | (F.col("assigned") <= F.col("start"))).drop("assigned"))


def linked_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak parts whose complements lie within ``scope`` characters."""
    cells = parts.withColumn("cell", F.floor(F.col("start") / scope))
    group = (F.when(F.col("kind").isin("assign", "hex", "secret"), "any_secret").otherwise(F.col("kind")))
    marks = (cells.groupBy("row", "cell", group.alias("near")).agg(F.min("start").alias("first"), F.max("start").alias("last"))
             .withColumn("step", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
             .select("row", (F.col("cell") + F.col("step")).alias("cell"), "near", "step", "first", "last"))
    weak = cells.where(~F.col("kind").isin(*BASE_KINDS))
    # an earlier cell's last part is its nearest, a later cell's first part is
    within = (F.when(F.col("step") == 1, F.col("start") - F.col("last") <= scope)
              .when(F.col("step") == -1, F.col("first") - F.col("start") <= scope).otherwise(True))
    near = {kind: F.coalesce(F.bool_or(F.col("near") == kind), F.lit(False)) for kind in
            ("any_secret", "access", "account", "endpoint")}
    return (weak.join(marks, ["row", "cell"]).where(within).groupBy("row", "kind", "start", "end")
            .agg(*[flag.alias(f"near_{kind}") for kind, flag in near.items()])
            .where("""case kind when 'secret' then near_access or (near_account and near_endpoint)
                      when 'account' then near_any_secret and near_endpoint
                      else near_any_secret and (near_account or near_access) end""")
            .select("row", "kind", "start", "end"))


def find_credentials(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id`` and ``spans``, an array of (start, rank of the kind, end, kind) in that order."""
    rows, parts = credential_parts(documents, id_col, text_col)
    spans = parts.where(F.col("kind").isin(*BASE_KINDS)).unionByName(linked_parts(parts))
    rank = F.array_position(F.array(*[F.lit(kind) for kind in KINDS]), F.col("kind"))
    grouped = spans.groupBy("row").agg(F.array_sort(F.collect_list(
        F.struct("start", rank.alias("rank"), "end", "kind"))).alias("spans"))
    return rows.join(grouped, "row", "left").select("id", F.coalesce("spans", F.array().cast(
        "array<struct<start:bigint,rank:bigint,end:bigint,kind:string>>")).alias("spans"))


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the base spans and all spans as text."""
    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return find_credentials(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"),
        *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(of_kinds(*BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
