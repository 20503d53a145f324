"""Queries that run each operator with default settings on a folder of tables, plus equivalent SQL.

The folder holds ``documents``, ``labels`` and ``pages`` as Parquet. The SQL dialect is DuckDB.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from feedmill.llm.byte_bpe import tokenize_and_split
from feedmill.llm.corpus import WORD_PATTERN, text_or_empty, extract_words
from feedmill.llm.cross_entropy import cross_entropy_difference
from feedmill.llm.exact_dedup import find_exact_duplicates
from feedmill.llm.facts import join_annotations
from feedmill.llm.genetic_packing import pack_pieces
from feedmill.llm.html_extraction import extract_main_text
from feedmill.llm.measures import BULLET_PATTERN, STOP_WORDS, SYMBOL_PATTERN
from feedmill.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    with_quality_score,
)
from feedmill.llm.quality_rules import BASE_RULES, apply_rules
from feedmill.llm.sentence_pieces import encode_texts
from feedmill.llm.simhash import find_near_duplicates
from feedmill.llm.substring_dedup import remove_repeated_passages
from feedmill.llm.token_shards import read_token_shards, write_token_shards
from feedmill.llm.tokenizer_files import tokenizer_file
from feedmill.sources.tables import table_path
from feedmill.storage import scratch_folder

BYTE_BPE = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_LENGTH = 2048
SEPARATOR_ID = 0
QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
PASSAGE_WORDS = 50


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder).select("doc_id", "text")


def is_held_out() -> Column:
    """Flag the 20% of document ids whose labels are held out for testing."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_default_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality classifier on the folder's documents, excluding held-out labels."""
    labels = read_corpus_table(spark, folder, "labels")
    return fit_quality_model(_read_texts(spark, folder), labels.filter(~is_held_out()))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the packed sequences and a checksum of its token ids."""
    pieces = tokenize_and_split(
        docs, tokenizer_file(BYTE_BPE), SEQUENCE_LENGTH, SEPARATOR_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts, whether it fails a base rule, and whether it passes all rules."""
    base_rule_names = lit([rule.name for rule in BASE_RULES])
    return apply_rules(_read_texts(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


_WORDS_SQL = f"""
SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words
FROM documents"""

RULE_VERDICTS_SQL = f"""
WITH texts AS (
    SELECT *,
           list_filter(string_split(text, chr(10)), lambda l: regexp_matches(l, '{WORD_PATTERN}')) AS lines
    FROM ({_WORDS_SQL})
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), repeats AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM (
        SELECT doc_id, place,
               word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
        FROM places WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    ) QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1
), stop_words AS (
    SELECT unnest([word, upper(word), upper(word[1]) || word[2:]])
    FROM (SELECT unnest(string_split('{" ".join(STOP_WORDS.values())}', ' ')) AS word)
), counts AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(text, '{SYMBOL_PATTERN}')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           (SELECT count(DISTINCT place) FROM repeats WHERE doc_id = t.doc_id) AS n_repeat_words,
           (SELECT count(*) FROM places WHERE doc_id = t.doc_id AND word IN (FROM stop_words))
               AS stops,
           len(list_filter(lines, lambda l: regexp_matches(l, '{BULLET_PATTERN}'))) AS bullets,
           len(list_filter(lines, lambda l: regexp_matches(l, '([.]{{3}}|…)[ \\t\\r]*$')))
               AS ellipses
    FROM texts t
), verdicts AS (
    SELECT *, concat_ws(',',
        if(n_words < 50, 'too_short', NULL),
        if(2 * n_repeat_words > n_words, 'repeated_phrases', NULL),
        if(word_chars NOT BETWEEN 3 * n_words AND 12 * n_words, 'word_length', NULL),
        if(10 * n_symbols > n_words, 'symbols', NULL),
        if(100 * stops < 3 * n_words, 'stop_words', NULL),
        if(2 * n_dup_lines > n_lines, 'repeated_lines', NULL),
        if(10 * bullets > 9 * n_lines, 'bullet_lines', NULL),
        if(10 * ellipses > 3 * n_lines, 'ellipsis_lines', NULL)) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules
FROM verdicts"""


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the largest id and the size of each document's exact-duplicate group."""
    groups = find_exact_duplicates(spark, table_path(sf_dir, "documents"))
    digest = lower(F.hex("digest")).alias("text_sha256")
    return groups.select("doc_id", "keep_id", "group_size", "kept", digest)


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `build_packing_plan` on all documents."""
    return build_packing_plan(_read_texts(spark, sf_dir))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference: documents labelled good vs. the full corpus."""
    docs = _read_texts(spark, sf_dir)
    labels = read_corpus_table(spark, sf_dir, "labels")
    positive_ids = labels.filter((col("quality") == 1) & ~is_held_out()).select(
        "doc_id"
    )
    target_docs = join_annotations(docs, positive_ids, "semi", doc_id=col("doc_id"))
    return cross_entropy_difference(docs, target_docs, tokenizer_file(BYTE_BPE))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out."""
    return with_quality_score(
        _read_texts(spark, sf_dir), fit_default_quality_model(spark, sf_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    deduped = remove_repeated_passages(_read_texts(spark, sf_dir), PASSAGE_WORDS)
    num_removed = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    with_counts = deduped.select(
        "doc_id",
        extract_words(text_or_empty()).alias("kept"),
        num_removed.alias("n_removed"),
    )
    return with_counts.select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = f"""
WITH places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM ({_WORDS_SQL})
), windows AS (
    SELECT *, if(count(*) OVER w = {PASSAGE_WORDS}, string_agg(word, ' ') OVER w, NULL) AS passage
    FROM places
    WINDOW w AS (PARTITION BY doc_id ORDER BY place
                 ROWS BETWEEN CURRENT ROW AND {PASSAGE_WORDS - 1} FOLLOWING)
), marked AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS {PASSAGE_WORDS - 1} PRECEDING) AS removed
    FROM (
        SELECT *,
               passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
        FROM windows
    )
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_corpus_table(spark, sf_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def sentence_piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    encoded = encode_texts(_read_texts(spark, sf_dir), tokenizer_file(PIECE_MODEL))
    num_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", num_tokens, "ids", "round_trip")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(
        _read_texts(spark, sf_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id", "kept")


def token_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as packed binary shards, then read back every token sequence."""
    folder = scratch_folder(spark, "tokens")
    docs = _read_texts(spark, sf_dir)
    tokenizer = tokenizer_file(BYTE_BPE)
    write_token_shards(docs, folder, tokenizer, capacity=SEQUENCE_LENGTH)
    return read_token_shards(spark, folder)
