"""Queries that run each operator with its production settings over the full tables in a folder.

The folder holds ``documents``, ``labels`` and ``embeddings`` as Parquet. Models are trained on a subset of the documents,
and the ``held_out`` column flags the rest, so that each result shows how well its model performs on unseen text.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    avg,
    col,
    concat,
    crc32,
    get,
    length,
    lit,
    map_entries,
    map_keys,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from carequeue.functions.columns import alias_columns, null_as_zero
from carequeue.llm.byte_pairs import decode_texts, encode_texts, read_vocabulary
from carequeue.llm.chat import format_reply_trees, extract_loss_texts, parse_turns
from carequeue.llm.jaccard import JaccardConfig, jaccard_components
from carequeue.llm.language_model import count_vocabulary, train_language_model
from carequeue.llm.license_templates import BASE_TEMPLATES
from carequeue.llm.licenses import scan_licenses
from carequeue.llm.mixing import (
    Mixture,
    compute_compatible_weights,
    sample_copy_counts,
    fit_sampling_rates,
    compute_tempered_weights,
    train_domain_classifier,
)
from carequeue.llm.packing import Capacity, tokenize_into_pieces, pack_pieces
from carequeue.llm.quality import train_quality_model
from carequeue.llm.repair import repair_conversations, compute_repair_digests
from carequeue.llm.reply_trees import turns_to_messages
from carequeue.llm.rows import store
from carequeue.llm.search import quantize, top_inner_products
from carequeue.llm.semantic_duplicates import find_semantic_duplicates
from carequeue.llm.toxicity import ToxicityModel, train_toxicity_model
from carequeue.session import apply_defaults

SEQUENCE_CAPACITY = Capacity(tokens=1024)
END_OF_DOCUMENT_ID = 2
# Scores at or above this threshold predict label 1.
DECISION_THRESHOLD = 0.5
# Languages and sources are weighted in proportion to their token count raised to this power, which upsamples small ones.
MIXING_EXPONENT = 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    apply_defaults(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a recurrent language model trained on six of seven folds."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=7)
    vocabulary = count_vocabulary(documents.filter(~held_out))
    encoded = vocabulary.encode(documents)
    scores = train_language_model(vocabulary, encoded.filter(~held_out)).score(encoded)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents connected by a Jaccard similarity of at least 0.9 over three-word shingles."""
    config = JaccardConfig(shingle_words=3, threshold=Fraction(9, 10))
    return jaccard_components(read_table(spark, folder, "documents"), config)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for every 100th id, with embeddings quantized to 1/1024."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize("embedding", 1024).alias("embedding")
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % 100 == 0), vectors, count=10
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the confirmed toxic examples in four of five folds."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_toxicity_model(
        documents.filter(~held_out),
        read_table(spark, folder, "labels").filter(~held_out),
    )
    return _select_predictions(model.score(documents), held_out)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability of being good with a model trained on the labels in two of three folds."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    model = train_quality_model(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    return _select_predictions(model.score(documents), held_out)


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's source, most likely language, sampling rate and copy count in a tempered mixture.

    Each row also has the target and expected token counts of its source and language, and whether all targets were met.
    """
    mixture = fit_tempered_mixture(read_table(spark, folder, "documents"))
    entries = transform(
        map_entries("domains"),
        lambda entry: struct(*alias_columns(share=entry.value, name=entry.key)),
    )
    top_domain = array_max(entries)
    group_columns = alias_columns(
        source=get(map_keys("sources"), 0),
        domain=top_domain["name"],
        posterior=top_domain["share"],
    )
    copy_counts = sample_copy_counts(mixture.rates).select(
        "doc_id", *group_columns, "n_tokens", "rate", "copies"
    )
    report = mixture.with_tokens_of(
        mixture.with_tokens_of(copy_counts, "sources", "source"), "domains", "domain"
    )
    token_columns = report.drop(*copy_counts.columns).columns
    return report.select(
        *copy_counts.columns, *token_columns, lit(mixture.converged).alias("converged")
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group same-label vectors connected by a cosine similarity of at least 0.93, and pick one to keep per group."""
    return find_semantic_duplicates(
        read_table(spark, folder, "embeddings"), threshold=0.93
    )


def packing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sequence and offset of every document piece when packed into 1,024-token sequences."""
    return build_packing_plan(read_table(spark, folder, "documents"))


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses detected in each document, with the positions of matches to the three base templates."""
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_TEMPLATES)
    )

    def to_csv(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).cast("long").alias("first_word"),
        array_max(base_matches["start"]).cast("long").alias("last_word"),
        *alias_columns(
            base_labels=to_csv(base_matches),
            labels=to_csv(col("matches")),
            score=null_as_zero(array_max("matches.score")),
        ),
    )


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and of the text decoded from them."""
    vocabulary = read_vocabulary()
    encoded = encode_texts(read_table(spark, folder, "documents"), vocabulary)
    return decode_texts(encoded.select("doc_id", "ids"), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def build_repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return the defects and repair digest for each ``conv_id`` in ``conversations``, including those with no turns."""
    repair = repair_conversations(turns)
    report = (
        conversations.select("conv_id")
        .distinct()
        .join(repair.report, "conv_id", "left")
    )
    report = report.join(compute_repair_digests(repair.edits), "conv_id", "left")
    defaults = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return report.fillna(dict.fromkeys(repair.report.columns[1:], 0) | defaults)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, and return sizes and checksums of the re-parsed turns and the text in the loss spans."""
    conversations = format_reply_trees(turns_to_messages(turns))
    loss_text = array_join(extract_loss_texts("formatted", "loss_spans"), "")
    parsed = conversations.select(
        "conv_id",
        "formatted",
        *alias_columns(turns=parse_turns("formatted"), learned=loss_text),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def fit_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a model on the documents labelled toxic. Non-toxic labels are used only to estimate the class prior."""
    is_toxic = col("toxic") == 1
    prior = labels.agg(null_as_zero(avg(is_toxic.cast("int")))).first()[0]
    return train_toxicity_model(documents, labels.filter(is_toxic), prior)


def fit_tempered_mixture(documents: DataFrame) -> Mixture:
    """Fit sampling rates that temper the weights of sources and their languages while preserving the total token count."""
    memberships = train_domain_classifier(documents, documents, "lang").memberships(
        documents
    )
    source_weights = compute_tempered_weights(memberships, "sources", MIXING_EXPONENT)
    domain_weights = compute_compatible_weights(
        memberships, source_weights, MIXING_EXPONENT
    )
    return fit_sampling_rates(
        memberships, {"domains": domain_weights, "sources": source_weights}
    )


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Tokenize and pack the documents, returning each piece with a checksum in place of its token ids."""
    pieces = tokenize_into_pieces(
        documents, SEQUENCE_CAPACITY.tokens, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_CAPACITY
    )


def build_packed_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize and pack the documents, returning each piece with its token ids and their checksum."""
    pieces = tokenize_into_pieces(
        documents, SEQUENCE_CAPACITY.tokens, END_OF_DOCUMENT_ID
    ).withColumn("ids_crc32", crc32("ids"))
    # A surrogate key distinguishes duplicate pieces. Materialize it, because a task retry could generate different values.
    pieces = store(
        pieces.withColumn("serial", monotonically_increasing_id()), "token-pieces"
    )
    # Pack on lengths alone so that no worker holds a shard's token ids, then use a shuffle hash join to avoid sorting them.
    placements = pack_pieces(pieces.select("serial", "length"), SEQUENCE_CAPACITY).drop(
        "length"
    )
    return pieces.join(placements.hint("shuffle_hash"), "serial").drop("serial")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", *alias_columns(held_out=held_out, score="score", predicted=predicted)
    )
