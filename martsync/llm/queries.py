"""Queries that apply each corpus operator to a full table. Every query takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsync.llm.bpe import bpe_decode, bpe_encode
from martsync.llm.corpus import (
    tokenize_and_chunk,
    is_held_out,
    build_quality_model,
    read_table,
    resolve_tokenizer_path,
    build_toxicity_model,
)
from martsync.llm.digests import ids_crc32, ids_sha256
from martsync.llm.html_extraction import extract_main_text
from martsync.llm.neighbours import find_nearest_neighbours
from martsync.llm.packing import pack_chunks
from martsync.llm.quality import score_quality
from martsync.llm.simhash import find_near_duplicate_groups
from martsync.llm.token_files import read_token_files, write_token_files
from martsync.llm.tokenization import encode_text
from martsync.llm.toxicity import score_toxicity
from martsync.llm.url_filter import Rule, classify_urls
from martsync.llm.warc import read_warc, write_warc
from martsync.workspace import WorkFolder

FILE_EOS_ID = 2

SITE_RULES = [
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
]
# If no site rule matches, block hosts that contain one of these words.
SPAM_WORDS = [
    "betting",
    "casino",
    "escort",
    "gambling",
    "poker",
    "porn",
    "viagra",
    "xxx",
]
SPAM_RULES = [Rule("block", f"*^{word}^*", priority=-1) for word in SPAM_WORDS]


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, with the site ``rule`` or fallback ``spam_rule`` applied."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), SITE_RULES + SPAM_RULES
    )
    return classified.selectExpr(
        "page_id",
        "host",
        "path",
        "if(priority = 0, rule, NULL) AS rule",
        "verdict",
        "if(priority < 0, rule, NULL) AS spam_rule",
    )


URL_VERDICTS_SQL = f"""
WITH rules(verdict, rule) AS (VALUES {", ".join(f"('{rule.verdict}', '{rule.pattern}')" for rule in SITE_RULES)}),
addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
matched AS (
    SELECT *,
           (SELECT arg_max(rule, length(rule)) FROM rules
            WHERE ends_with('.' || host, '.' || split_part(rule, '/', 1))
              AND starts_with(path, substr(rule, strpos(rule, '/')))) AS rule,
           (SELECT '*^' || first(word ORDER BY length(word) DESC, word) || '^*' FROM unnest({SPAM_WORDS}) AS spam(word)
            WHERE list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)) AS spam
    FROM addresses
)
SELECT page_id, host, path, rule, coalesce(verdict, if(spam IS NULL, 'allow', 'block')) AS verdict,
       if(rule IS NULL, spam, NULL) AS spam_rule
FROM matched LEFT JOIN rules USING (rule)
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each record's metadata."""
    work_dir = WorkFolder(spark, "archive")
    write_warc(read_table(spark, data_dir, "pages"), work_dir.path)
    records = read_warc(spark, work_dir.path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    chunks = tokenize_and_chunk(read_table(spark, data_dir, "documents"))
    return pack_chunks(chunks.withColumn("ids_crc32", ids_crc32("ids")).drop("ids"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", bpe_encode("text", resolve_tokenizer_path()).alias("ids")
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_sha256("ids").alias("ids_sha256"),
        F.sha2(bpe_decode("ids", resolve_tokenizer_path()), 256).alias(
            "decoded_sha256"
        ),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back token files, returning each document's offset, token count and checksum."""
    docs = read_table(spark, data_dir, "documents")
    work_dir = WorkFolder(spark, "token-files")
    write_token_files(
        docs.select(
            "doc_id",
            encode_text("text", resolve_tokenizer_path(), FILE_EOS_ID).alias("ids"),
        ),
        work_dir.path,
    )
    return read_token_files(spark, work_dir.path).select(
        "doc_id",
        "start",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_crc32("ids").alias("ids_crc32"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and count toxic passages, using a model trained without held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, build_toxicity_model(docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, log-likelihood ratio and quality filter result."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, build_quality_model(docs, data_dir))


BASE_COUNTS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
words AS (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT row, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS triple
    FROM words WINDOW text AS (PARTITION BY row ORDER BY place)
),
repeated AS (SELECT row, place FROM windows QUALIFY count(triple) OVER (PARTITION BY row, triple) > 1),
covered AS (
    SELECT row, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT row, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY row
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
       len(words) < 50 OR 100 * coalesce(n_repeat_words, 0) > 50 * len(words) AS base_failed
FROM texts LEFT JOIN covered USING (row)
"""
