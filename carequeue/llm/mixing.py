"""Corpus mixing to target weights, with soft assignment of documents to domains.

A naive Bayes classifier, trained on a labelled table, computes each document's domain posteriors. Projected gradient
descent then fits a sampling rate per document, so that the expected token count of every domain and source matches
its target in the least-squares sense. Only built-in Spark functions are used. Targets and updates stay in DataFrames,
so their number is unbounded; each iteration collects only the loss and the number of unmet targets to the driver.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    create_map,
    exp,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    lower,
    map_from_arrays,
    map_from_entries,
    map_keys,
    map_values,
    map_zip_with,
    shiftrightunsigned,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from carequeue.functions.columns import ColumnOrName, alias_columns, null_as_zero
from carequeue.llm.expressions import nested_literal, bind_once
from carequeue.llm.rows import is_sample_candidate, deduplicate_by_id, store
from carequeue.operators.joins import fits_broadcast, join_summary
from carequeue.operators.ranking import top_n_per_key
from carequeue.sources.scratch import ScratchScope

# Maps each membership column to its groups' target fractions of all tokens, given either as a mapping from group name
# to weight or as a DataFrame with ``group`` and ``weight`` columns.
Targets = Mapping[str, Mapping[str, float] | DataFrame]

# Words within a text are highly correlated, so their combined evidence is capped at the equivalent of this many words.
_SMOOTHING_WORDS = 2


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model: domain ``priors`` and a table with one row per observed ``word`` and ``domain`` pair.

    ``gain`` is the word's log probability in the domain minus that of an unseen word, which is equal across domains.
    ``first`` flags exactly one row per word, so that the word is counted only once after a join.
    """

    priors: Mapping[str, float]
    words: DataFrame

    def memberships(
        self,
        documents: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ) -> DataFrame:
        """Return one row per id with ``n_tokens`` (the full text's word count) and two maps of group membership shares.

        ``domains`` holds the posteriors, which equal the priors if the text is null or has no known words. ``sources``
        holds the document's source, or is empty if that is null. Rows with a null id are dropped, and duplicate ids
        keep the row with the greatest text and source. Extra columns are ignored, and empty input gives empty output.
        """
        docs = documents.select(
            *alias_columns(
                id=id_column, text=text_column, source=col(source_column).cast("string")
            )
        )
        words = deduplicate_by_id(docs, "id", "text", "source").select(
            "id", "source", _explode_words("text")
        )
        is_token = (col("word") != "") & coalesce("first", lit(True))
        gains = map_from_entries(
            collect_list(when(col("domain").isNotNull(), struct("domain", "gain")))
        )
        damping = _SMOOTHING_WORDS / greatest("n_known", lit(_SMOOTHING_WORDS))
        priors = nested_literal(dict(self.priors), "map<string, double>")
        logits = map_zip_with(
            priors,
            "gains",
            lambda _, prior, gain: log(prior) + damping * null_as_zero(gain),
        )
        odds = bind_once(
            array_max("logits"),
            lambda max_logit: transform("logits", lambda logit: exp(logit - max_logit)),
        )
        doc_scores = (
            _join_lookup(words, self.words, ["word"], "left")
            .groupBy("id", "source", "domain")
            .agg(
                *alias_columns(
                    n_tokens=count_if(is_token),
                    n_known=count_if("first"),
                    gain=F.sum("gain"),
                )
            )
            .groupBy("id", "source")
            .agg(
                *alias_columns(
                    n_tokens=F.sum("n_tokens"), n_known=F.sum("n_known"), gains=gains
                )
            )
            .withColumn("logits", map_values(logits))
            .withColumn("odds", odds)
        )
        posteriors = bind_once(
            _total(col("odds")), lambda total: transform("odds", lambda x: x / total)
        )
        sources = when(
            col("source").isNotNull(), create_map("source", lit(1.0))
        ).otherwise(create_map())
        domains = map_from_arrays(
            nested_literal(list(self.priors), "array<string>"), posteriors
        )
        result = doc_scores.select(
            col("id").alias(id_column),
            "n_tokens",
            *alias_columns(domains=domains, sources=sources),
        )
        return store(result, "memberships")


@dataclass(frozen=True)
class Mixture:
    """Memberships with a sampling ``rate`` per document, plus statistics on how closely the rates meet the targets.

    ``groups`` has one row per targeted ``column`` and ``group``, with its current (``present``), target (``wanted``)
    and ``expected`` token counts. ``converged`` is true if every group is within the tolerance.
    """

    rates: DataFrame
    groups: DataFrame
    converged: bool = False

    def with_tokens_of(self, df: DataFrame, column: str, group: str) -> DataFrame:
        """Add ``<group>_wanted`` and ``<group>_expected`` token counts for ``column``, with ``group`` as the join key."""
        token_columns = alias_columns(
            **{
                group: "group",
                f"{group}_wanted": "wanted",
                f"{group}_expected": "expected",
            }
        )
        return _join_lookup(
            df,
            self.groups.filter(col("column") == column).select(*token_columns),
            [group],
            "left",
        )


def train_domain_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    sample_per_domain: int = 1000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DomainClassifier:
    """Train a classifier on all words in the full texts of up to ``sample_per_domain`` labelled documents per domain.

    Priors are computed from all of ``labels``, after dropping duplicates and rows with a null id or domain. The number
    of domains is unbounded. Only their sizes are collected to the driver, as many values as one document's posteriors.
    """
    labels = (
        labels.select(
            *alias_columns(id=id_column, label=col(label_column).cast("string"))
        )
        .dropna()
        .distinct()
    )
    sizes = dict(sorted(labels.groupBy("label").count().collect()))
    id_hash = xxhash64("id")
    domain_size = nested_literal(sizes, "map<string, long>")[col("label")]
    candidates = labels.filter(
        is_sample_candidate(id_hash, sample_per_domain, domain_size)
    )
    sample = store(
        top_n_per_key(
            candidates, ["label"], [id_hash, "id"], sample_per_domain, "draw"
        ),
        "domain-sample",
    )
    texts = documents.select(*alias_columns(id=id_column, text=text_column))
    # Deduplicate so that a heavily repeated text cannot dominate its domain's training data.
    texts = store(
        _join_lookup(texts, sample, ["id"]).select("label", "text").distinct(),
        "sample-texts",
    )

    words = texts.select("label", _explode_words("text")).filter(col("word") != "")
    counts = store(words.groupBy("label", "word").count(), "domain-words")
    totals = store(
        counts.groupBy("label").agg(F.sum("count").alias("total")), "domain-totals"
    )
    vocabulary = counts.groupBy("word").agg(F.min("label").alias("first_label"))
    # Add the same smoothing probability to every domain, so that rare words aren't biased toward domains with little text.
    smoothing = 1 / (totals.agg(F.max("total")).first()[0] or 1)
    gain = log1p(col("count") / col("total") / smoothing)
    model = _join_lookup(join_summary(counts, vocabulary, ["word"]), totals, ["label"])
    model = model.select(
        "word",
        *alias_columns(
            domain="label", gain=gain, first=col("label") == col("first_label")
        ),
    )
    priors = {domain: size / sum(sizes.values()) for domain, size in sizes.items()}
    return DomainClassifier(priors, store(model, "domain-model"))


def compute_tempered_weights(
    memberships: DataFrame, column: str, exponent: float
) -> DataFrame:
    """Return a ``weight`` per ``group``, proportional to its token count raised to ``exponent``.

    An exponent of 1 keeps the current weights and 0 makes them uniform. The non-empty groups keep their combined share.
    """
    sizes = _explode_group_shares(memberships, [column], "n_tokens").groupBy("group")
    sizes = sizes.agg(F.sum(col("n_tokens") * col("share")).alias("tokens")).filter(
        col("tokens") > 0
    )
    sizes = store(
        sizes.withColumn("power", F.pow("tokens", float(exponent))), "group-sizes"
    )
    scale = sizes.agg(null_as_zero(F.sum("tokens") / F.sum("power"))).first()[0] / max(
        1, _count_total_tokens(memberships)
    )
    return sizes.select("group", (scale * col("power")).alias("weight"))


def compute_compatible_weights(
    memberships: DataFrame, source_weights: DataFrame, exponent: float
) -> DataFrame:
    """Return a ``weight`` per domain (as ``group``), tempered as far as the source weights allow.

    Independently tempered weights conflict when a domain is concentrated in a few sources. Instead, each document is
    reweighted by its domains' tempering factors, and every source is then rescaled to its own weight. By construction,
    the resulting domain weights can be met together with the source weights.
    """
    tokens = col("n_tokens") * col("share")
    sizes = (
        _explode_group_shares(memberships, ["domains"], "n_tokens")
        .groupBy("group")
        .agg(F.sum(tokens))
        .collect()
    )
    factors = nested_literal(
        {domain: size ** (exponent - 1) for domain, size in sizes if size},
        "map<string, double>",
    )
    doc_factor = _total(
        map_values(
            map_zip_with("domains", factors, lambda _, share, factor: share * factor)
        )
    )

    reweighted = memberships.withColumns(
        {"source": get(map_keys("sources"), 0), "favour": doc_factor}
    )
    strata = _explode_group_shares(
        reweighted, ["domains"], "source", "n_tokens", "favour"
    ).groupBy("source", "group")
    strata = store(
        strata.agg(
            *alias_columns(
                present=F.sum(tokens), favoured=F.sum(tokens * col("favour"))
            )
        ),
        "source-domains",
    )
    source_totals = strata.groupBy("source").agg(
        *alias_columns(present=F.sum("present"), favoured=F.sum("favoured"))
    )
    weight = coalesce("weight", col("present") / max(1, sum(size for _, size in sizes)))
    scales = source_totals.join(
        source_weights.withColumnRenamed("group", "source"), "source", "left"
    )
    scales = scales.select("source", try_divide(weight, "favoured").alias("scale"))
    by_domain = join_summary(strata, scales, ["source"], match_nulls=True).groupBy(
        "group"
    )
    return store(
        by_domain.agg(F.sum(col("favoured") * col("scale")).alias("weight")).dropna(),
        "domain-weights",
    )


def fit_sampling_rates(
    memberships: DataFrame,
    targets: Targets,
    total_tokens: float | None = None,
    highest_rate: float | None = None,
    tolerance: float = 1e-3,
    max_iterations: int = 200,
    id_column: str = "doc_id",
) -> Mixture:
    """Fit nonnegative sampling rates that give each group its target fraction of ``total_tokens`` (default: all tokens).

    Starting from rates of 1, minimizes the sum over groups of the squared error divided by the current token count.
    The fit converges when every group is within ``tolerance`` of its target, relative to its current token count. It
    stops with a warning if the loss plateaus because the targets are infeasible, or after ``max_iterations``. Groups
    without a target are unconstrained, and documents with equal memberships get equal rates. ``memberships`` must have
    one row per id. Rates are capped only by the optional ``highest_rate``, which can keep a rare group below its target.
    """
    token_budget = (
        _count_total_tokens(memberships) if total_tokens is None else total_tokens
    )
    weights = _build_weight_table(memberships.sparkSession, targets)
    if weights.filter(col("weight") < 0).count():
        raise ValueError("a target weight cannot be negative")
    target_tokens = weights.select(
        "column", "group", (col("weight") * token_budget).alias("wanted")
    )

    def build_mixture(rates_df: DataFrame) -> Mixture:
        return Mixture(
            rates_df,
            store(
                _sum_tokens_by_group(rates_df, list(targets), target_tokens),
                "group-tokens",
            ),
        )

    shares = _explode_group_shares(
        memberships, list(targets), col(id_column).alias("id")
    )
    rates = memberships.select(*alias_columns(id=id_column, rate=lit(1.0)))
    mixture = build_mixture(memberships.withColumn("rate", lit(1.0)))
    loss = math.inf
    residual = col("wanted") - col("expected")
    relative_residual = try_divide(residual, "present")
    is_unmet = F.abs(residual) > tolerance * col("present")
    # A document's shares sum to at most 1 per column, so any step size below 2 / (number of columns) reduces the loss.
    step_size = 2 / (len(targets) + 1)
    projected_rate = least(greatest(F.sum("rate"), lit(0.0)), lit(highest_rate))
    with ScratchScope() as scope:
        for _ in range(max_iterations):
            updates = _join_lookup(shares, mixture.groups, ["column", "group"])
            updates = updates.select(
                "id", (step_size * relative_residual * col("share")).alias("rate")
            )
            rates = store(
                rates.unionByName(updates)
                .groupBy("id")
                .agg(projected_rate.alias("rate")),
                "rates",
            )
            mixture = build_mixture(
                memberships.drop("rate").join(
                    rates.withColumnRenamed("id", id_column), id_column
                )
            )
            scope.keep_only(rates, mixture.groups)
            previous_loss = loss
            num_unmet, loss = mixture.groups.agg(
                count_if(is_unmet), null_as_zero(F.sum(residual * relative_residual))
            ).first()
            if not num_unmet:
                return replace(mixture, converged=True)
            if loss >= previous_loss * (1 - tolerance):
                break
    warnings.warn(
        "the targets are not met; see the mixture's wanted and expected tokens",
        stacklevel=2,
    )
    return mixture


def sample_copy_counts(
    rates: DataFrame, seed: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """Add ``copies`` by unbiased stochastic rounding of the rate, using a hash of the id as the random value.

    A null rate gives null copies. Rows with the same id, including null, get the same random value. All rows and
    columns are preserved, except that an existing ``copies`` column is replaced. Empty input gives empty output.
    """
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit("copies"), lit(seed), id_column), 11) / 2.0**53
    )
    return rates.withColumn("copies", floor(col("rate") + uniform_draw).cast("int"))


def resample(
    documents: DataFrame,
    copy_counts: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Repeat each document, with all its columns, by its ``copies`` in ``copy_counts``, treating null as zero.

    Duplicate ids keep the row that the rate was computed for: the one with the greatest text and source, with ties
    broken by the greatest values in the remaining columns.
    """
    repeated_ids = copy_counts.select(
        explode(array_repeat(id_column, col("copies"))).alias(id_column)
    )
    order_columns = (
        name for name in (text_column, source_column) if name in documents.columns
    )
    documents = deduplicate_by_id(documents, id_column, *order_columns)
    return documents.join(repeated_ids, id_column).select(documents["*"])


def _explode_words(text_column: str) -> Column:
    """Explode text into one row per ``word`` in a ``select``. Blank text or edge whitespace gives empty or null words."""
    return explode_outer(split(lower(text_column), r"\s+")).alias("word")


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + null_as_zero(x))


def _count_total_tokens(memberships: DataFrame) -> int:
    return memberships.agg(null_as_zero(F.sum("n_tokens"))).first()[0]


def _join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialized lookup table, broadcasting it only if it is small enough."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    return join_summary(df, lookup_df, keys, how)


def _build_weight_table(spark: SparkSession, targets: Targets) -> DataFrame:
    """Return one row per target, with its ``column``, ``group`` and ``weight``."""
    tables = {
        column: weights
        for column, weights in targets.items()
        if isinstance(weights, DataFrame)
    }
    mappings = {
        column: dict(weights)
        for column, weights in targets.items()
        if column not in tables
    }
    entries = explode(
        nested_literal(mappings, "map<string, map<string, double>>")
    ).alias("column", "weights")
    result = spark.range(0, 1, numPartitions=1).select(entries)
    result = result.select("column", explode("weights").alias("group", "weight"))
    for column, table in tables.items():
        result = result.unionByName(
            table.select(lit(column).alias("column"), "group", "weight")
        )
    return result


def _explode_group_shares(
    memberships: DataFrame, columns: list[str], *extra_columns: ColumnOrName
) -> DataFrame:
    """Explode membership maps into ``column``, ``group`` and ``share`` rows, carrying ``extra_columns`` through."""
    share_maps = create_map(
        *(part for column in columns for part in (lit(column), col(column)))
    )
    entries = explode(share_maps.cast("map<string, map<string, double>>")).alias(
        "column", "shares"
    )
    by_column = memberships.select(*extra_columns, entries)
    return by_column.select("*", explode("shares").alias("group", "share")).drop(
        "shares"
    )


def _sum_tokens_by_group(
    rates: DataFrame, columns: list[str], target_tokens: DataFrame
) -> DataFrame:
    """Return each targeted group's ``present`` and ``wanted`` token counts, and the count ``expected`` at the rates."""
    tokens = col("n_tokens") * col("share")
    shares = _explode_group_shares(rates, columns, "n_tokens", "rate")
    shares = shares.select(
        "column", "group", *alias_columns(present=tokens, expected=col("rate") * tokens)
    )
    sums = alias_columns(
        present=null_as_zero(F.sum("present")),
        wanted=F.sum("wanted"),
        expected=null_as_zero(F.sum("expected")),
    )
    groups = (
        shares.unionByName(target_tokens, allowMissingColumns=True)
        .groupBy("column", "group")
        .agg(*sums)
    )
    return groups.filter(col("wanted").isNotNull())
