"""Corpus operators with production settings, run on a directory of ``documents`` and ``pages``.

Each function taking ``(spark, data_dir)`` reports on a full table. Long outputs are replaced with
hashes so that two runs can be compared cheaply.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from millrace.llm.columns import repartition_small_input, words
from millrace.llm.exact_dedup import mark_exact_duplicates
from millrace.llm.language_id import identify_language, train_language_classifier
from millrace.llm.language_model import score_likelihood, train_language_model
from millrace.llm.lattice import Vocabulary
from millrace.llm.main_text import extract_main_text
from millrace.llm.mixing import TemperatureWeights, keyword_topic, mix_documents
from millrace.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from millrace.llm.quality import score_quality
from millrace.llm.secret_patterns import RULES
from millrace.llm.secret_scan import MODEL_KIND, scan_secrets, train_secret_model
from millrace.llm.simhash import mark_near_duplicates
from millrace.llm.substring_dedup import remove_repeated_windows
from millrace.llm.tokenizer_files import resolve_tokenizer_path
from millrace.sources.tables import read_table

PIECE_VOCABULARY = "piece_bpe_32k.model"
TOKENIZER = "word_bpe_49k.json"
END_ID = 0
SEQUENCE_TOKENS = 2048

# Sample half of the tokens, flattening the source distribution most and the topic one least.
MIXTURE = {
    "source": TemperatureWeights(0.5),
    "lang": TemperatureWeights(0.7),
    "topic": TemperatureWeights(0.9),
}
MIXTURE_SHARE = 0.5

# Keywords used to assign a topic when the input has no topic column.
TOPICS = {
    "law": "copyright court law legal licence license licensed rights terms",
    "computing": "api code computer database password server software token",
    "contact": "address contact email mail phone",
    "science": "biology chemistry experiment physics research science theory",
    "business": "bank business company customer market price profit",
}


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, probability of being good, and filter decision."""
    return score_quality(documents(spark, data_dir), keep=["doc_id"]).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop later repeats of 20-word windows; return word counts and a hash of the retained text."""
    deduplicated = remove_repeated_windows(
        documents(spark, data_dir).select("doc_id", "text"), window=20
    )
    digest = sha2(array_join(words("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds."""
    docs = documents(spark, data_dir).withColumn("held_out", _is_held_out(7))
    model = train_language_model(docs.filter("NOT held_out"), _load_vocabulary())
    return score_likelihood(docs, model, keep=["doc_id", "held_out"])


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, f"{data_dir}/pages.parquet"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on three of four folds."""
    docs = documents(spark, data_dir).withColumn("held_out", _is_held_out(4))
    classifier = train_language_classifier(
        docs.filter("NOT held_out"), _load_vocabulary()
    )
    return identify_language(docs, classifier).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, plus rule match counts and their hash."""
    docs = documents(spark, data_dir)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return scan_secrets(docs, train_secret_model(docs)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULES
        ),
        sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(filter_by_kind(*RULES, MODEL_KIND)).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with identical text."""
    return mark_exact_duplicates(documents(spark, data_dir), keep=["doc_id"])


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return sequence_layout(documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    docs = documents(spark, data_dir)
    marked = mark_near_duplicates(docs, shingle=3, max_distance=2, keep=["doc_id"])
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return marked.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and sampled flag for the target mixture."""
    return apply_default_mixture(documents(spark, data_dir), keep=["doc_id", *MIXTURE])


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return read_table(spark, f"{data_dir}/documents.parquet")


def apply_default_mixture(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Run ``mix_documents`` with production targets, inferring a missing ``topic`` by keyword."""
    docs = repartition_small_input(docs)
    if "topic" not in docs.columns:
        docs = docs.withColumn("topic", keyword_topic("text", TOPICS, "general"))
    return mix_documents(docs, MIXTURE, MIXTURE_SHARE, keep=keep)


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack the documents, replacing each chunk's token ids with a checksum."""
    chunks = _chunk_documents(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_chunks(chunks, SEQUENCE_TOKENS)


def training_sequences(docs: DataFrame) -> DataFrame:
    """Tokenize and pack the documents into one row per sequence, with its token ids."""
    return assemble_sequences(pack_chunks(_chunk_documents(docs), SEQUENCE_TOKENS))


def _chunk_documents(docs: DataFrame) -> DataFrame:
    return tokenize_and_chunk(
        docs,
        resolve_tokenizer_path(TOKENIZER),
        END_ID,
        SEQUENCE_TOKENS,
        word_by_word=True,
    )


def _is_held_out(n_folds: int) -> Column:
    """Select one of ``n_folds`` folds by hashing ``doc_id``. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def _load_vocabulary() -> Vocabulary:
    return Vocabulary.from_sentencepiece(resolve_tokenizer_path(PIECE_VOCABULARY))
