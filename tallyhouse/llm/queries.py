"""Queries that run each operator on a data directory's tables with production settings.

The results are compact: texts and token ids are reduced to counts and checksums that can be
compared between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    flatten,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
    size,
    transform,
)

from tallyhouse.llm.chat import format_conversations, extract_loss_text, parse_turns
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.page_archives import archive_pages, list_captures
from tallyhouse.llm.quality import assess_quality
from tallyhouse.llm.sharding import shuffle_into_shards
from tallyhouse.llm.simhash import near_duplicate_groups
from tallyhouse.llm.substrings import remove_repeated_passages
from tallyhouse.llm.tables import read_table, text_bytes
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.tokenizing import Vocabulary
from tallyhouse.llm.toxicity import fit_lexicon, labelled_examples, score_toxicity
from tallyhouse.llm.warc import read_chunks
from tallyhouse.llm.words import WORD_PATTERN
from tallyhouse.operators.frames import collect_ordered_list
from tallyhouse.session import create_scratch_dir

SHARD_COUNT = 16
SEQUENCE_TOKENS = 2048
TOXICITY_THRESHOLD = 0.3
# A text that fails any of these rules is unusable by any standard.
BASE_RULES = ["too_short", "repeated_phrases"]


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position after a uniform shuffle into 16 shards of equal row count."""
    shards = shuffle_into_shards(_documents(spark, data_dir), SHARD_COUNT)
    return shards.select(
        "doc_id",
        (length(text_bytes()).cast("long") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' token ids to scratch files, then read them back and summarize them."""
    scratch_dir = create_scratch_dir(spark)
    vocabulary = Vocabulary.load(spark, "word_bpe_49k.json", end_id=2)
    write_token_files(_documents(spark, data_dir), vocabulary, scratch_dir)
    stored = read_token_files(spark, scratch_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item that it contains."""
    return find_contamination(
        _documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2048-token sequences."""
    return pack_for_training(_documents(spark, data_dir)).drop("ids")


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Run ``pack_documents`` with the production vocabulary and sequence length."""
    vocabulary = Vocabulary.load(docs.sparkSession, "byte_bpe_50k.json", end_id=0)
    return pack_documents(docs, vocabulary, SEQUENCE_TOKENS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document of its near-duplicate group."""
    groups = near_duplicate_groups(_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output.

    SHA-256 cannot be combined from partial hashes, so unlike the formatting itself, this report
    needs each conversation to fit in one row. Only split conversations incur an extra shuffle.
    """
    formatted = col("formatted")
    segments = format_conversations(turns).select(
        "conv_id",
        "segment",
        "is_split",
        parse_turns(formatted).alias("turns"),
        extract_loss_text(formatted, col("loss_spans")).alias("loss"),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    split_conversations = segments.filter("is_split").groupBy("conv_id")
    reassembled = split_conversations.agg(
        flatten(collect_ordered_list("turns", "segment")).alias("turns"),
        array_join(collect_ordered_list("loss", "segment"), "").alias("loss"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
    conversations = (
        segments.filter("NOT is_split").select(*reassembled.columns).union(reassembled)
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return conversations.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, whether it fails a base rule and whether it is kept."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = arrays_overlap("broken_rules", lit(BASE_RULES)).alias("base_failed")
    assessed = assess_quality(_documents(spark, data_dir))
    return assessed.select("doc_id", *count_cols, base_failed, "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document using a lexicon fitted on the labels outside the holdout set."""
    docs = _documents(spark, data_dir)
    training_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    scored = score_toxicity(docs, fit_lexicon(labelled_examples(docs, training_labels)))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to scratch WARC archives, then read them back and list their records."""
    scratch_dir = create_scratch_dir(spark)
    archive_pages(read_table(spark, data_dir, "pages"), scratch_dir)
    captures = list_captures(read_chunks(spark, scratch_dir))
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents and hash the rest."""
    retained_text = array_join(regexp_extract_all("text", lit(WORD_PATTERN), 0), " ")
    digest = sha2(coalesce(retained_text, lit("")), 256).alias("kept_sha256")
    deduplicated = remove_repeated_passages(_documents(spark, data_dir))
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    """Flag a deterministic 25% holdout by hash of ``doc_id``. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
