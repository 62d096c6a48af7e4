"""Leaked credentials in whole texts, told from examples by who else has them.

Strict patterns find assignments of secrets, access keys and long hexadecimal
strings; those always count. Loose patterns propose further tokens. Each value
is hashed and counted over the whole corpus by the distinct repositories and
owners that hold it, equal texts as one: a value that many owners or very many
repositories share is a copied example, one that stays with its owner and looks
random is a live credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.common import staged, whole_text
from souk.llm.spans import as_text, find_spans, in_order, overlaps

KINDS = ["assign", "access", "hex"]
#: Further kinds that count only when they look live.
TOKENS = ["token", "key_block", "login_url"]
#: A value held by more owners than this is an example that was copied.
MOST_OWNERS = 2
#: So is one in more repositories than this, whoever owns them; an owner may use a live one in several.
MOST_REPOSITORIES = 10
#: A live value has this many different characters and mixes letters and digits.
LEAST_CHARACTERS = 10

_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]++"""
_VALUE = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
_LOOSE = {
    "token": r"(?<![A-Za-z0-9_-])(?:gh[pousr]_[A-Za-z0-9]{30,}+|sk-[A-Za-z0-9_-]{20,}+|xox[abprs]-[A-Za-z0-9-]{10,}+"
             r"|eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+)",
    "key_block": r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[A-Za-z0-9+/=\s]{40,}+",
    "login_url": r"[a-z][a-z0-9+]{2,9}://[^\s:/@]{1,64}:[^\s:/@]{6,}+@[A-Za-z0-9.-]++",
}


def secret_spans(rows: DataFrame, text: str) -> DataFrame:
    """Add a column of spans for each kind, strict and loose."""
    value = lambda hit: F.regexp_replace(hit, _VALUE, "")
    rows = find_spans(rows, text, "assign", _ASSIGN, lambda hit: F.length(value(hit)) >= 8)
    rows = find_spans(rows, text, "access", r"AKIA[A-Z0-9]{12,}+", lambda hit: F.lit(True))
    rows = find_spans(rows, text, "hex", r"(?<![0-9a-f])[0-9a-f]{32,}+", lambda hit: F.lit(True))
    for kind, pattern in _LOOSE.items():
        rows = find_spans(rows, text, kind, pattern, lambda hit: F.lit(True))
    return rows


def _looks_live(value: Column) -> Column:
    characters = F.size(F.array_distinct(F.split(F.substring(value, 1, 256), "")))
    return (characters >= LEAST_CHARACTERS) & value.rlike("[0-9]") & value.rlike("[A-Za-z]")


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """Every document's secrets: doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live, n_copied.

    The first counts and the digest cover the strict spans. ``spans`` adds the
    loose ones that look live; ``n_live`` and ``n_copied`` say how many of all
    spans look live and how many are copied examples. A mirrored text counts for
one repository and owner only. ``docs`` has doc_id, text
    and the two columns named; a null repository or owner is one like any other,
    null texts count as empty, and rows that repeat an id each get a row. An
    empty table gives no rows.
    """
    rows = docs.select("doc_id", F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
                       F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), whole_text().alias("text"))
    spans = secret_spans(rows, "text")
    # The texts are read once: what follows works on the spans found in them.
    stored = staged(spans.select(F.monotonically_increasing_id().alias("row"), "doc_id", "repository", "owner",
                                 F.xxhash64("text").alias("copy"), *KINDS, F.concat(*TOKENS).alias("loose")), "secrets")
    value = F.regexp_replace("span.text", _VALUE, "")
    held = (stored.select("row", "repository", "owner", "copy", F.explode(F.concat(*KINDS, "loose")).alias("span"))
            .select("row", "repository", "owner", "copy", "span", F.xxhash64(value).alias("value"), _looks_live(value).alias("random")))
    # A value copied into a third of all documents is first reduced to one row for each text, then for each repository.
    spread = (held.groupBy("value", "copy").agg(F.min(F.struct("owner", "repository")).alias("home"))
              .select("value", "home.*").distinct().groupBy("value", "owner")
              .agg(F.count("*").alias("repositories")).groupBy("value")
              .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    copied = (F.col("owners") > MOST_OWNERS) | (F.col("repositories") > MOST_REPOSITORIES)
    live = F.col("random") & ~copied
    verdicts = (held.join(spread, "value").groupBy("row").agg(
        F.count_if(live).alias("n_live"), F.count_if(copied).alias("n_copied"),
        F.collect_list(F.when(live & F.col("span.kind").isin(TOKENS), F.col("span"))).alias("live")))
    strict = in_order(F.concat(*KINDS), KINDS)
    extra = F.filter(F.coalesce("live", F.array().cast(stored.schema["loose"].dataType)),
                     lambda s: ~F.exists(F.concat(*KINDS), lambda k: overlaps(k, s)))
    return stored.join(verdicts, "row", "left").select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(as_text(strict), 256).alias("base_sha256"),
        as_text(in_order(F.concat(*KINDS, extra), KINDS + TOKENS)).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"))
