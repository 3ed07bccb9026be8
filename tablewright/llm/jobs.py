"""Report jobs that run the corpus operators with their production settings.

Each job takes a Spark session and the directory containing ``documents``, ``labels`` and ``pages``.
It runs one operator over the full table and reduces large outputs to digests so that runs can be
compared. Jobs expressible in plain SQL have a DuckDB version in ``<job>.sql`` next to this module.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.mixing import plan_mix
from tablewright.llm.packing import pack_best_fit, tokenize_and_chunk
from tablewright.llm.quality import score_quality
from tablewright.llm.secret_scan import BASE_RULES, find_secrets
from tablewright.llm.simhash import cluster_near_duplicates
from tablewright.llm.staging import new_staging_path
from tablewright.llm.substring_dedup import remove_repeated_passages
from tablewright.llm.token_shards import TokenShards
from tablewright.llm.tokens import tokenizer_path
from tablewright.llm.toxicity import ToxicityModel
from tablewright.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls, split_url
from tablewright.operators.joins import lookup
from tablewright.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
SEQUENCE_TOKENS = 1024
PASSAGE_WORDS = 20
NEAR_DEDUP_PARAMS = {"shingle_words": 3, "max_distance": 3}
MIX_PARAMS = {"weights": (3, 1, 2), "total": 1.5, "max_repeats": 2}
TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# Hostname keywords that indicate pornography, gambling, drug sales, spam or advertising.
UNWANTED_HOST_WORDS = (
    *("adult", "porn", "xxx"),
    *("casino", "poker", "bets", "betting"),
    *("pills", "viagra"),
    *("spam", "ads", "adserver"),
)


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and report word counts and a digest of each remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), PASSAGE_WORDS
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1024-token training sequences and report each chunk's position."""
    docs = read_table(spark, data_dir, "documents")
    chunks = tokenize_and_chunk(
        docs, tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    return pack_best_fit(_with_checksum(chunks), SEQUENCE_TOKENS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic counts, filter decision and probability of being high quality."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = score_quality(read_table(spark, data_dir, "documents"))
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest for base rules, and spans for all rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the word count sampled from each document for a mix of 150% of the corpus size."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), **MIX_PARAMS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    URL templates are learned from two label sources. A page is labelled unwanted if its hostname
    contains one of ``UNWANTED_HOST_WORDS``. Otherwise, if its path ends in a document id, it
    inherits that document's label: unwanted if the document is toxic or low quality.
    """
    is_poor = F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("is_poor")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(is_poor)
    host, path = split_url(F.col("url"))
    doc_id = F.regexp_extract(path, r"/([0-9]+)(\.\w+|/)?$", 1).try_cast("bigint")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    is_unwanted_host = F.arrays_overlap(
        F.split(host, "[^a-z]+"), F.lit(list(UNWANTED_HOST_WORDS))
    )
    classified = classify_urls(
        lookup(pages, labels, "doc_id"), is_unwanted_host | F.col("is_poor"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the smallest id in its connected component.

    Two documents share an edge if their fingerprints have a Hamming distance of at most 3.
    """
    clusters = cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), **NEAR_DEDUP_PARAMS
    )
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token shards, to a new directory by default, and list their contents."""
    docs = read_table(spark, data_dir, "documents")
    shards = TokenShards.write(
        docs,
        output_dir or new_staging_path(spark),
        tokenizer_path(TOKENIZER),
        EOS_TOKEN_ID,
    )
    return _with_checksum(shards.documents())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with a quarter of the labels held out, then score every document."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = ToxicityModel.fit(docs, labels.filter(~is_held_out)).score(docs, "score")
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
