"""Resample a corpus to target domain weights when documents have soft domain memberships.

A document with ``t`` tokens, posteriors ``p`` and sampling rate ``r`` adds ``t * r * p`` to the
expected token totals of the domains. Projected gradient descent finds nonnegative rates that
minimise the squared residuals against the target totals, each divided by its domain's size.
With documents weighted by token count, the loss has curvature at most one, so a step size of one
decreases it.

Each step updates a rate by ``p`` times one small vector, the relative residuals. Steps are
accumulated before projection, so one value per domain, its *term*, determines all rates after any
number of steps. Of all rates that meet the targets, this converges to those closest to the initial
rates. Each step is one aggregation over a narrow table that is never rewritten, and momentum
accelerates slow convergence.

Sources can also have targets. They act as a second set of domains, with each document in exactly
one. There may be millions, so their terms are kept in a table that is joined to the documents.
The combined loss has curvature at most two, so joint optimisation uses a smaller step size.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from landtally.errors import SettingsError
from landtally.llm.documents import (
    document_key,
    scratch_name,
    deterministic_uniform,
    normalised_text,
)
from landtally.llm.domains import DomainClassifier
from landtally.llm.tables import join_lookup, materialize
from landtally.llm.workers import make_batch_udf

COPIES_PER_TASK = 256

_JOINT_STEP_SIZE = 0.64
_MAX_REPORTED_SOURCES = 5
_SOURCE_COLUMNS = ("source", "documents", "tokens", "target", "term")


@dataclass(frozen=True)
class RateRule:
    """Sampling rate parameters: the initial rate, the upper bound, and one term per domain."""

    start: float
    max_rate: float
    terms: np.ndarray

    def rate(self, tokens: Column, posteriors: Column, source_term: Column) -> Column:
        """Compute the sampling rate. Token-free documents have no gradient and keep ``start``."""
        adjustment = sum(
            (posteriors[i] * float(x) for i, x in enumerate(self.terms)), source_term
        )
        unclipped = self.start - when(tokens > 0, adjustment).otherwise(0.0)
        return least(greatest(unclipped, lit(0.0)), lit(float(self.max_rate)))


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the available, target and expected token counts per domain.

    ``sources`` is a materialized table of the same counts per ``source`` (``tokens``, ``target``
    and ``expected``), plus ``documents`` and ``term``. It is ``None`` without source targets.
    """

    classifier: DomainClassifier
    rule: RateRule
    sources: DataFrame | None
    available_tokens: np.ndarray
    target_tokens: np.ndarray
    expected_tokens: np.ndarray
    largest_rate: float

    def require_targets(self, tolerance: float = 0.005) -> None:
        """Raise if a domain misses its target by more than ``tolerance`` times the total target.

        A tolerance is needed because posteriors are never exactly zero, so a target of zero is
        never met exactly.
        """
        if message := self._missed_domains(tolerance):
            raise SettingsError(message)

    def concerns(self, tolerance: float = 0.005, usual_rate: float = 20.0) -> list[str]:
        """Return warnings about missed targets, dropped domains and heavy oversampling."""
        messages = [self._missed_domains(tolerance), self._missed_sources(tolerance)]
        for domain, available, target in zip(
            self.classifier.domains, self.available_tokens, self.target_tokens
        ):
            if target == 0 and available >= 1:
                label = (
                    "with an unlisted label"
                    if domain is None
                    else f"of the domain {domain}"
                )
                messages.append(
                    f"The mix drops the texts {label}, about {available:.0f} tokens"
                )
        if self.largest_rate > usual_rate:
            messages.append(
                f"The mix repeats a document about {self.largest_rate:.0f} times"
            )
        return [message for message in messages if message]

    def _missed_domains(self, tolerance: float) -> str | None:
        abs_errors = np.abs(self.expected_tokens - self.target_tokens)
        if abs_errors.max() <= tolerance * self.target_tokens.sum():
            return None
        return (
            f"The domains {self.classifier.domains} reach {self.expected_tokens.round()} tokens "
            f"instead of {self.target_tokens.round()}"
        )

    def _missed_sources(self, tolerance: float) -> str | None:
        if self.sources is None:
            return None
        error = F.abs(_source_residual())
        missed = self.sources.where(error > tolerance * float(self.target_tokens.sum()))
        names = [
            row.source
            for row in missed.orderBy(error.desc(), "source").head(
                _MAX_REPORTED_SOURCES
            )
        ]
        return f"Sources miss their targets, most of all {names}" if names else None


def fit_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    size: float = 1.0,
    max_rate: float = math.inf,
    tolerance: float = 5e-4,
    max_steps: int = 100,
    source_weight: Callable[[Column, Column], Column] | None = None,
) -> Mixture:
    """Fit sampling rates on all documents for ``size`` times their tokens, split by ``weights``.

    Tokens are words. Domains without a weight get a target of zero. Weights are normalised to sum
    to one over the domains known to the classifier; if it knows none, the current proportions are
    kept. The solver stops when the total absolute residual, or its change in one step, is below
    ``tolerance`` times the total target. Rates are unbounded unless ``max_rate`` is set. Infeasible
    targets yield the least-squares rates and a residual, which :meth:`Mixture.concerns` reports.

    ``source_weight`` computes the weight of each ``source`` from two columns, its name and its
    token count. The sources' combined share of the mixture is split by these weights; a null or
    empty ``source`` is excluded. If domain and source targets are not met jointly, a second solver
    run of up to ``max_steps`` fits the domain targets only.
    """
    if min(size, max_rate, *weights.values()) < 0:
        raise ValueError("Weights, size and max_rate must not be negative")
    source = _source_name() if source_weight else lit("")
    classified = documents.select(
        _classify_domains(documents, classifier), source
    ).toDF("of", "source")
    memberships = materialize(classified.select("of.*", "source"), "memberships")

    shares = np.array([weights.get(domain, 0.0) for domain in classifier.domains])
    available = np.array(
        memberships.agg(*_sum_tokens_by_domain(col("n_tokens"), len(shares))).first()
    )
    targets = size * (
        available.sum() * shares / shares.sum() if shares.any() else available
    )
    sources, n_weighted_sources = _build_source_targets(
        memberships, source_weight, size
    )
    lookup_stats = sources.agg(count("*"), F.sum("documents")).first()

    abs_tolerance = tolerance * targets.sum()
    solver = _RateSolver(
        memberships, lookup_stats, available, targets, abs_tolerance, max_steps
    )
    state = solver.evaluate(RateRule(size, max_rate, np.zeros(len(shares))), sources)
    if n_weighted_sources > 1:
        state = solver.run(state, _JOINT_STEP_SIZE, source_step=_JOINT_STEP_SIZE)
    state = solver.run(state, 1.0, source_step=0.0)
    sources = (
        state.sources.select(*_SOURCE_COLUMNS, "expected")
        if n_weighted_sources > 1
        else None
    )
    return Mixture(
        classifier,
        state.rule,
        sources,
        available,
        targets,
        state.expected,
        state.largest_rate,
    )


def assign_sampling_rates(
    documents: DataFrame, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Add ``n_tokens``, ``posteriors``, ``rate`` and ``copies``, replacing columns of those names.

    Posteriors follow the order of the classifier's domains. ``copies`` is the rate after unbiased
    stochastic rounding. The rounding depends only on the id, text and ``seed``, so it is the same
    for duplicate rows and task retries; a null id is treated like any other id. Long texts are
    classified in full. Null, empty and blank texts have no tokens and keep the initial rate.
    """
    source_col, weight_col, term_col = map(
        scratch_name, ("source", "documents", "term")
    )
    if mixture.sources is None:
        with_terms = documents.withColumn(term_col, lit(0.0))
    else:
        terms = mixture.sources.select("source", "documents", "term").toDF(
            source_col, weight_col, term_col
        )
        keyed = documents.withColumn(source_col, _source_name())
        with_terms = join_lookup(keyed, terms, [source_col], weight_col, "left")
    membership = _classify_domains(documents, mixture.classifier)
    columns = {field: membership[field] for field in ("n_tokens", "posteriors")}
    rate = mixture.rule.rate(col("n_tokens"), col("posteriors"), zeroifnull(term_col))
    copies = floor(rate + deterministic_uniform(document_key(), lit(seed)))
    with_rates = with_terms.withColumns(columns).withColumns(
        {"rate": rate, "copies": copies}
    )
    return with_rates.drop(source_col, weight_col, term_col)


def mix_documents(documents: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Emit each row, unchanged, ``copies`` times as computed by :func:`assign_sampling_rates`.

    When a rate exceeds ``COPIES_PER_TASK``, the copies are generated across multiple tasks.
    """
    row_col = scratch_name("row")
    input_cols = (
        ["doc_id", "text"] if mixture.sources is None else ["doc_id", "text", "source"]
    )
    with_rates = assign_sampling_rates(
        documents.select(*input_cols, struct("*").alias(row_col)), mixture, seed
    )
    chunk_offset = explode(sequence(lit(0), "copies", lit(COPIES_PER_TASK)))
    chunks = with_rates.select(row_col, "doc_id", "copies", chunk_offset.alias("made"))
    if mixture.largest_rate > COPIES_PER_TASK:
        # Set the count explicitly: AQE would coalesce these partitions, which are small until exploded.
        n_partitions = int(
            documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        chunks = chunks.repartition(n_partitions, "doc_id", "made")
    chunk_size = least(col("copies") - col("made"), lit(COPIES_PER_TASK)).cast("int")
    return chunks.select(row_col, explode(array_repeat(lit(0), chunk_size))).select(
        f"{row_col}.*"
    )


@dataclass(frozen=True)
class _SolverState:
    """Current rates, expected tokens per domain, and error totals for ``sources`` with a target."""

    rule: RateRule
    sources: DataFrame
    expected: np.ndarray
    largest_rate: float
    source_gaps: float
    source_loss: float
    source_change: float


@dataclass(frozen=True)
class _RateSolver:
    memberships: DataFrame
    sources_and_documents: tuple[int, int]
    available: np.ndarray
    targets: np.ndarray
    close_enough: float
    max_steps: int

    def run(self, state: _SolverState, step: float, source_step: float) -> _SolverState:
        """Run gradient descent from ``state``. A ``source_step`` of zero ignores source targets."""
        with_sources = source_step > 0
        prev_terms = state.rule.terms
        prev_loss = math.inf
        change = math.inf
        slow_steps = 0
        for _ in range(self.max_steps):
            residuals = state.expected - self.targets
            total_error = np.abs(residuals).sum() + with_sources * state.source_gaps
            if min(total_error, change) <= self.close_enough:
                break
            gradient = residuals / np.maximum(self.available, 1)
            loss = residuals @ gradient + with_sources * state.source_loss
            # Momentum builds up while the loss decreases slowly, and resets otherwise.
            slow_steps = slow_steps + 1 if prev_loss / 4 < loss <= prev_loss else 0
            momentum = slow_steps / (slow_steps + 3)

            new_terms = state.rule.terms + step * gradient
            rule = replace(
                state.rule, terms=new_terms + momentum * (new_terms - prev_terms)
            )
            source_gradient = _source_residual() / greatest("tokens", lit(1))
            new_source_term = col("term") + source_step * source_gradient
            term = new_source_term + momentum * (new_source_term - col("settled"))
            sources = state.sources.withColumns(
                {"term": term, "settled": new_source_term}
            )

            prev_expected = state.expected
            state = self.evaluate(rule, sources)
            change = (
                np.abs(state.expected - prev_expected).sum()
                + with_sources * state.source_change
            )
            prev_terms, prev_loss = new_terms, loss
        return state

    def evaluate(self, rule: RateRule, sources: DataFrame) -> _SolverState:
        """Aggregate the expected tokens of all documents, first by source and then globally."""
        rate = rule.rate(col("n_tokens"), col("posteriors"), col("term"))
        sources = sources.select(
            *_SOURCE_COLUMNS, "settled", col("expected").alias("before")
        )
        with_rates = join_lookup(
            self.memberships,
            sources,
            ["source"],
            "documents",
            extent=self.sources_and_documents,
        ).withColumn("rate", rate)
        tokens = col("n_tokens") * col("rate")
        domains = range(len(self.targets))
        by_source = with_rates.groupBy(*sources.columns).agg(
            F.sum(tokens).alias("expected"),
            array(*_sum_tokens_by_domain(tokens, len(domains))).alias("by_domain"),
            F.max("rate").alias("largest_rate"),
        )
        sources = materialize(by_source, "source-terms")
        agg_exprs = [
            F.max("largest_rate"),
            F.sum(F.abs(_source_residual())),
            F.sum(_source_residual() ** 2 / greatest("tokens", lit(1))),
            F.sum(F.abs(col("expected") - col("before"))),
            *(F.sum(col("by_domain")[domain]) for domain in domains),
        ]
        totals = sources.agg(*map(zeroifnull, agg_exprs)).first()
        return _SolverState(rule, sources, np.array(totals[4:]), *totals[:4])


def _source_name() -> Column:
    return coalesce(col("source").cast("string"), lit(""))


def _source_residual() -> Column:
    return zeroifnull(col("expected") - col("target"))


def _sum_tokens_by_domain(tokens: Column, n_domains: int) -> list[Column]:
    return [zeroifnull(F.sum(tokens * col("posteriors")[i])) for i in range(n_domains)]


def _build_source_targets(
    memberships: DataFrame,
    source_weight: Callable[[Column, Column], Column] | None,
    size: float,
) -> tuple[DataFrame, int]:
    """Return the initial sources table and the number of sources that have a ``target``."""
    name = col("source")
    tokens = col("tokens")
    weight = col("weight")
    weight_expr = lit(source_weight(name, tokens) if source_weight else None).cast(
        "double"
    )
    sizes = memberships.groupBy("source").agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    )
    sources = materialize(
        sizes.withColumn("weight", when(name != "", weight_expr)), "sources"
    )
    # Exclude sources without tokens, since they cannot meet a target.
    is_eligible = weight.isNotNull() & (tokens > 0)
    n_eligible, min_weight, total_weight, total_tokens = (
        sources.where(is_eligible)
        .agg(count("*"), F.min(weight), F.sum(weight), F.sum(tokens))
        .first()
    )
    if n_eligible and not (min_weight >= 0 and math.isfinite(total_weight)):
        raise ValueError("Source weights must be finite and not negative")
    scale = lit(size * total_tokens / total_weight if total_weight else None).cast(
        "double"
    )
    zeros = dict.fromkeys(("term", "settled", "expected"), lit(0.0))
    targets = sources.withColumns(
        {"target": when(is_eligible, weight * scale), **zeros}
    )
    return targets, n_eligible if total_weight else 0


def _classify_domains(documents: DataFrame, classifier: DomainClassifier) -> Column:
    classify = partial(_classify_domains_batch, classifier)
    result_type = "n_tokens long, posteriors array<double>"
    return make_batch_udf(documents.sparkSession, classify, result_type)(
        normalised_text()
    )


def _classify_domains_batch(classifier: DomainClassifier, texts: pa.Array) -> pa.Array:
    token_counts, posteriors = classifier.classify(texts)
    offsets = np.arange(len(posteriors) + 1) * posteriors.shape[1]
    posterior_lists = pa.ListArray.from_arrays(offsets, posteriors.ravel())
    return pa.StructArray.from_arrays(
        [token_counts, posterior_lists], ["n_tokens", "posteriors"]
    )
