"""Toxicity classification with a classifier chain (Read et al., 2011).

Each category has a linear model over a text's terms and the predicted probabilities of the preceding categories.
Training uses out-of-fold probabilities: each example is held out from both feature selection and fitting of the
model that scores it. Later models therefore weight earlier predictions by how well they generalise to unseen text.

Terms are lower-cased words, runs of symbols, and their prefixes, which act as stems to cover inflections and
compounds missing from the labelled data. Term counting and feature selection run in Spark, so only a small matrix is
fitted on the driver. Scoring reads each text in full and needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    exists,
    lit,
    make_valid_utf8,
    map_entries,
    map_from_arrays,
    xxhash64,
)

from smogline.algorithms.keys import first_per_key
from smogline.functions.expressions import sql_list, aliased_columns
from smogline.llm import logistic
from smogline.llm.batches import (
    expand_ranges,
    list_array,
    lengths_to_offsets,
    slice_batches,
    text_slices,
)
from smogline.llm.columns import select_clean_texts
from smogline.llm.logistic import Sparse
from smogline.storage import materialized

# Maximum number of labelled documents used for training, sampled by lowest id hash.
MAX_EXAMPLES = 20_000
FOLDS = 3
TERMS_PER_MODEL = 500
RIDGE = 0.3
THRESHOLD = 0.5

_STEM_LENGTHS = (4, 5, 6, 7)
# Critical value of the G-test for independence of term and label at p = 0.001.
_MIN_G_STATISTIC = 10.83
_UNLABELLED = -1


def count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[Sparse, pa.Array]:
    """Return the document-term count matrix and its `vocabulary`, which defaults to all terms in `texts`."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\pL\pM\pN]+", r" \0 "
    )
    parts = pc.ascii_split_whitespace(spaced)
    words = parts.flatten().cast(pa.string())
    word_to_token = pc.list_parent_indices(parts).to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    whole_words = pc.binary_join_element_wise(words.filter(lengths > 0), "", " ")
    stems = [
        pc.utf8_slice_codeunits(words.filter(lengths >= length), 0, length)
        for length in _STEM_LENGTHS
    ]
    terms = pa.concat_arrays([whole_words, *stems])
    term_to_token = np.concatenate(
        [word_to_token[lengths >= length] for length in (1, *_STEM_LENGTHS)]
    )

    vocabulary = terms.unique() if vocabulary is None else vocabulary
    columns = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    term_to_token = term_to_token[columns >= 0]
    columns = columns[columns >= 0]
    terms_per_token = np.bincount(term_to_token, minlength=len(parts))
    token_ids = encoded.indices.to_numpy()
    token_idx, term_idx = expand_ranges(
        lengths_to_offsets(terms_per_token)[token_ids], terms_per_token[token_ids]
    )
    rows = pc.list_parent_indices(tokens).to_numpy()[token_idx]
    cells, counts = np.unique(
        rows * len(vocabulary) + columns[np.argsort(term_to_token)][term_idx],
        return_counts=True,
    )
    return (
        Sparse(
            *np.divmod(cells, max(len(vocabulary), 1)),
            counts,
            (len(texts), len(vocabulary)),
        ),
        vocabulary,
    )


def _build_features(counts: Sparse, text_lengths: np.ndarray) -> Sparse:
    """Log-scale the term counts and add an intercept and a length feature, as long texts match more terms by chance."""
    log_counts = counts._replace(values=1 + np.log(counts.values))
    return log_counts.with_column(np.full(len(text_lengths), 10.0)).with_column(
        np.log1p(text_lengths / 1000)
    )


@dataclass(frozen=True)
class ClassifierChain:
    """A chain of linear models. `weights[i]` covers the terms, intercept, text length and `i` preceding predictions."""

    categories: tuple[str, ...]
    terms: tuple[str, ...]
    weights: tuple[np.ndarray, ...]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return one row of category probabilities per text."""
        counts, _ = count_terms(texts, pa.array(self.terms, pa.string()))
        features = _build_features(counts, pc.binary_length(texts).to_numpy())
        probs = []
        for weights in self.weights:
            probs.append(logistic.sigmoid(features.times(weights)))
            features = features.with_column(probs[-1])
        return np.column_stack(probs)

    def probabilities(self, text: Column) -> Column:
        """Return a map column from category to probability for `text`. Null is scored as an empty string."""

        @arrow_udf("ARRAY<DOUBLE>")
        def predict_udf(texts: pa.Array) -> pa.Array:
            probs = np.concatenate(
                [self.predict(texts[rows]) for rows in text_slices(texts)]
            )
            return list_array(
                probs.ravel(), len(self.categories) * np.arange(len(texts) + 1)
            )

        clean_text = make_valid_utf8(coalesce(text.cast("string"), lit("")))
        return map_from_arrays(lit(list(self.categories)), predict_udf(clean_text))


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    limit: int,
    num_folds: int,
) -> DataFrame:
    label_aggs = [
        coalesce(F.max((labels[name].cast("int") > 0).cast("int")), lit(_UNLABELLED))
        for name in categories
    ]
    doc_labels = labels.groupBy(labels["doc_id"].cast("bigint").alias("doc_id")).agg(
        array(label_aggs).alias("marks")
    )
    texts = select_clean_texts(docs)
    labelled = doc_labels.where(f"array_max(marks) > {_UNLABELLED}").join(
        texts.select("doc_id"), "doc_id", "semi"
    )
    sample = labelled.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    examples = first_per_key(
        texts.where("text != ''").join(broadcast(sample), "doc_id"), ["doc_id"], "text"
    )
    return examples.select(
        "*", *aliased_columns(fold=f"pmod(xxhash64(text), {num_folds:d})")
    )


def _count_term_labels(
    batches: Iterator[pa.RecordBatch], cells: list[tuple[int, int, int]]
) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency by category, fold and label. The term '' holds the example totals."""
    for batch in slice_batches(batches):
        counts, terms = count_terms(batch["text"])
        label_matrix = batch["marks"].flatten().to_numpy().reshape(len(batch), -1)
        term_counts = {"term": pa.concat_arrays([terms, pa.array([""])])}
        for category, fold, label in cells:
            row_mask = (batch["fold"].to_numpy() == fold) & (
                label_matrix[:, category] == label
            )
            doc_freq = np.bincount(
                counts.columns[row_mask[counts.rows]], minlength=len(terms)
            )
            term_counts[f"n_{category}_{fold}_{label}"] = np.append(
                doc_freq, row_mask.sum()
            )
        yield pa.record_batch(term_counts)


def _log_likelihood(negative: str, positive: str) -> str:
    def xlogx(count: str) -> str:
        return f"({count}) * ln(greatest({count}, 1))"

    return (
        f"({xlogx(negative)} + {xlogx(positive)} - {xlogx(f'{negative} + {positive}')})"
    )


_G_STATISTIC = f"""2 * ({_log_likelihood("having0", "having1")} - {_log_likelihood("overall0", "overall1")}
    + {_log_likelihood("overall0 - having0", "overall1 - having1")})"""


def _select_terms(
    examples: DataFrame, num_categories: int, num_folds: int
) -> dict[tuple[int, int], list[str]]:
    """Select the top terms by G statistic per category and held-out fold. Fold `num_folds` means no holdout."""
    cells = list(product(range(num_categories), range(num_folds), (0, 1)))
    count_cols = ["n_{}_{}_{}".format(*cell) for cell in cells]
    partial_sums = examples.mapInArrow(
        partial(_count_term_labels, cells=cells),
        f"term STRING, {' BIGINT, '.join(count_cols)} BIGINT",
    )
    term_counts = partial_sums.groupBy("term").agg(
        *aliased_columns(**{name: f"sum({name})" for name in count_cols})
    )
    with materialized(term_counts) as term_counts:
        totals = term_counts.where("term = ''").first()
        model_structs = []
        for category, holdout in (
            product(range(num_categories), range(num_folds + 1)) if totals else ()
        ):
            train_cols = [
                [
                    f"n_{category}_{fold}_{label}"
                    for fold in range(num_folds)
                    if fold != holdout
                ]
                for label in (0, 1)
            ]
            doc_freq_exprs = [
                f"{' + '.join(train_cols[label])} AS having{label}" for label in (0, 1)
            ]
            total_exprs = [
                f"{sum(totals[name] for name in train_cols[label])} AS overall{label}"
                for label in (0, 1)
            ]
            model_structs.append(
                f"struct({category} AS category, {holdout} AS left_out, {sql_list(doc_freq_exprs + total_exprs)})"
            )
        if not model_structs:
            return {}
        per_model = term_counts.selectExpr(
            "term", f"inline(array({sql_list(model_structs)}))"
        )
        significant = per_model.select(
            "*", *aliased_columns(evidence=_G_STATISTIC)
        ).where(f"evidence > {_MIN_G_STATISTIC}")
        rank = "row_number() OVER (PARTITION BY category, left_out ORDER BY evidence DESC, term)"
        top_terms = significant.selectExpr("*", f"{rank} AS rank").where(
            f"rank <= {TERMS_PER_MODEL}"
        )
        selected = (
            top_terms.groupBy("category", "left_out")
            .agg(*aliased_columns(terms="collect_list(term)"))
            .collect()
        )
    return {(row.category, row.left_out): row.terms for row in selected}


def _vectorise_batches(
    batches: Iterator[pa.RecordBatch], terms: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        counts, _ = count_terms(batch["text"], pa.array(terms, pa.string()))
        offsets = np.searchsorted(counts.rows, np.arange(len(batch) + 1))
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", "fold", "marks")}
            | {"size": pc.binary_length(batch["text"]).cast(pa.int64())}
            | {
                name: list_array(getattr(counts, name).astype(np.int32), offsets)
                for name in ("columns", "values")
            }
        )


def _collect_features(examples: DataFrame, terms: list[str]) -> tuple[Sparse, pa.Table]:
    """Collect the feature matrix for the selected terms to the driver. Both dimensions are bounded by parameters."""
    schema = "doc_id BIGINT, fold BIGINT, marks ARRAY<INT>, size BIGINT, columns ARRAY<INT>, values ARRAY<INT>"
    table = (
        examples.mapInArrow(partial(_vectorise_batches, terms=terms), schema)
        .toArrow()
        .sort_by("doc_id")
    )
    rows = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["columns"]).to_numpy()
    )
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    return (
        _build_features(
            Sparse(rows, columns, values, (len(table), len(terms))),
            table["size"].to_numpy(),
        ),
        table,
    )


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    num_folds: int = FOLDS,
    l2_penalty: float = RIDGE,
) -> ClassifierChain:
    """Train a classifier chain on up to `max_examples` of `docs`, using the binary `categories` columns of `labels`.

    The chain follows the order of `categories`. Null labels are ignored for their category, and conflicting labels
    resolve to 1. Rows without an id or text are dropped, and duplicate ids keep the text that sorts first. Identical
    texts are assigned to the same fold. With no training examples, every predicted probability is exactly 0.5.
    """
    if not categories or num_folds < 2:
        raise ValueError("a chain needs a category and at least two folds")
    with materialized(
        _sample_training_examples(docs, labels, categories, max_examples, num_folds)
    ) as examples:
        terms_by_model = _select_terms(examples, len(categories), num_folds)
        terms = sorted(
            {term for selected in terms_by_model.values() for term in selected}
        )
        features, table = _collect_features(examples, terms)
    fold_ids = table["fold"].to_numpy()
    label_matrix = (
        pc.list_flatten(table["marks"]).to_numpy().reshape(len(table), len(categories))
    )

    def fit_model(category: int, holdout: int) -> np.ndarray:
        selected = set(terms_by_model.get((category, holdout), ()))
        feature_mask = np.array(
            [term in selected for term in terms]
            + [True] * (features.shape[1] - len(terms))
        )
        train_mask = (fold_ids != holdout) & (label_matrix[:, category] != _UNLABELLED)
        entry_mask = train_mask[features.rows] & feature_mask[features.columns]
        return logistic.fit(
            features.only(entry_mask), label_matrix[:, category], l2_penalty
        )

    weights = [fit_model(0, num_folds)]
    for previous in range(len(categories) - 1):
        oof_logits = sum(
            (fold_ids == holdout) * features.times(fit_model(previous, holdout))
            for holdout in range(num_folds)
        )
        features = features.with_column(logistic.sigmoid(oof_logits))
        weights.append(fit_model(previous + 1, num_folds))
    return ClassifierChain(tuple(categories), tuple(terms), tuple(weights))


def _is_rejected(
    probabilities: Column, harmful_categories: Sequence[str], threshold: float
) -> Column:
    return exists(
        map_entries(probabilities),
        lambda entry: entry.key.isin(*harmful_categories) & (entry.value > threshold),
    )


def score_documents(
    docs: DataFrame,
    chain: ClassifierChain,
    harmful_categories: Sequence[str],
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each row's `doc_id`, category `probabilities` and `rejected` flag.

    A row is rejected if its probability for any of `harmful_categories` exceeds `threshold`. Rows are scored
    independently, so null ids and duplicates are preserved. Null text is scored as an empty string, other columns
    are ignored, and empty input gives empty output.
    """
    scored = docs.select(
        "doc_id", chain.probabilities(docs["text"]).alias("probabilities")
    )
    return scored.withColumn(
        "rejected", _is_rejected(scored["probabilities"], harmful_categories, threshold)
    )


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    harmful_categories: Sequence[str],
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Filter out the rows that `score_documents` would reject, leaving all columns unchanged."""
    return docs.where(
        ~_is_rejected(chain.probabilities(docs["text"]), harmful_categories, threshold)
    )
