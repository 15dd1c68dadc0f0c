"""Identify languages with a byte-level recurrent network trained on the corpus's own labelled rows.

Texts are split into windows that a bidirectional network processes in batches, so the cost per byte does not
grow with text length. The network predicts probabilities per byte, which are mean-pooled per document.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetfolio.llm.batches import bounded_slices, byte_lengths, sizes_to_offsets
from fleetfolio.llm.byte_gru import PAD, ByteGRU, train
from fleetfolio.llm.rows import pack_rows, unpack_rows, whole_text
from fleetfolio.operators.relational import broadcast_if_small
from fleetfolio.sources.scratch import materialize

UNDETERMINED = "und"
WINDOW_BYTES = 128
MAX_BATCH_WINDOWS = 2048
TRAINING_WINDOW_BYTES = 64
TRAINING_BATCH_SIZE = 96


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: ByteGRU

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return mean per-byte probabilities with shape (texts, languages). Empty texts get zeros."""
        sums = np.zeros((len(texts), len(self.languages)))
        for text_indices, probabilities in self._read(texts):
            np.add.at(sums, text_indices, probabilities.sum(axis=0).T)
        return sums / np.maximum([len(text) for text in texts], 1)[:, None]

    def spans(self, texts: Sequence[bytes]) -> Iterator[list[tuple[int, int, str]]]:
        """Yield each text's (start, end, language) spans of consecutive bytes with the same predicted language."""
        batch_labels = [
            probabilities.argmax(axis=1).T.ravel()
            for _, probabilities in self._read(texts)
        ]
        all_labels = np.concatenate(batch_labels or [[]])
        for text, offset in zip(
            texts, sizes_to_offsets(_window_counts(texts)) * WINDOW_BYTES
        ):
            labels = all_labels[offset : offset + len(text)]
            starts = np.flatnonzero(np.diff(labels, prepend=-1)).tolist()
            yield [
                (start, end, self.languages[labels[start]])
                for start, end in zip(starts, [*starts[1:], len(labels)])
            ]

    def _read(self, texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run inference on all windows in order, yielding (text indices, probabilities) per bounded-size batch."""
        counts = _window_counts(texts)
        padded = np.full(counts.sum() * WINDOW_BYTES, PAD, np.int16)
        for text, offset in zip(texts, sizes_to_offsets(counts) * WINDOW_BYTES):
            padded[offset : offset + len(text)] = np.frombuffer(text, np.uint8)
        windows = padded.reshape(-1, WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), counts)
        for offset in range(
            0, len(windows) if self.languages else 0, MAX_BATCH_WINDOWS
        ):
            batch = slice(offset, offset + MAX_BATCH_WINDOWS)
            yield text_indices[batch], self.network.probabilities(
                np.ascontiguousarray(windows[batch].T, np.intp)
            )


def train_language_model(
    docs: DataFrame,
    rows_per_language: int = 1000,
    max_rows: int = 50_000,
    bytes_per_row: int = 1024,
    hidden_size: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a network with ``hidden_size`` units per direction on rows that have a ``lang`` and a letter in ``text``.

    Training uses a deterministic hash-based sample of up to ``rows_per_language`` rows per language and
    ``max_rows`` in total, taking ``bytes_per_row`` bytes from a random offset in each. Increase ``hidden_size``
    and ``steps`` for more than a handful of languages. If no rows qualify, the model has no languages.
    """
    labelled = docs.filter(F.isnotnull("lang"))
    counts = broadcast_if_small(
        materialize(labelled.groupBy("lang").count(), "languages")
    )
    candidates = labelled.select(
        "lang", "text", F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    )
    # Each language is ranked in a single task, so prefilter to the lowest hashes (a few times the sample size).
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    candidates = candidates.join(counts, "lang").filter(
        (expected_rank <= 3 * rows_per_language) & _has_letter()
    )
    start = (
        F.pmod(
            "draw", F.greatest(F.octet_length("text") - bytes_per_row, F.lit(0)) + 1
        ).cast("int")
        + 1
    )
    excerpts = candidates.select(
        "lang",
        "draw",
        F.substring(F.col("text").cast("binary"), start, bytes_per_row).alias("text"),
    )
    ranked = excerpts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    sample = (
        ranked.filter(F.col("rank") <= rows_per_language)
        .orderBy("rank", "lang")
        .limit(max_rows)
        .collect()
    )

    languages = sorted({row.lang for row in sample})
    rng = np.random.default_rng(seed)
    network = ByteGRU.untrained(len(languages), hidden_size, rng)
    if sample:
        language_to_index = {
            language: index for index, language in enumerate(languages)
        }
        labels = np.array([language_to_index[row.lang] for row in sample])
        train(
            network, _training_batches([row.text for row in sample], labels, rng), steps
        )
    return LanguageModel(languages, network)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language of the full ``text`` as ``lang_pred`` and its probability as ``score``.

    Only the text is used for prediction. Ties resolve to the first language in code point order. The result is
    ``und`` with a score of 0 if the text is null or has no letters, or if the model has no languages.
    """

    @F.arrow_udf("array<double>")
    def predict_proba(texts: pa.Array) -> pa.Array:
        mean_probs = np.concatenate(
            [model.probabilities(batch) for batch in _iter_text_batches(texts)]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(model.languages), mean_probs.ravel()
        )

    rows = pack_rows(
        docs,
        known=_has_letter() & F.lit(bool(model.languages)),
        means=predict_proba.asNondeterministic()(_text_bytes()),
    )
    max_prob = F.array_max("means")
    language = F.get(
        F.lit(model.languages).cast("array<string>"),
        F.array_position("means", max_prob).cast("int") - 1,
    )
    return unpack_rows(
        rows,
        lang_pred=F.when(F.col("known"), language).otherwise(UNDETERMINED),
        score=F.when(F.col("known"), F.round(max_prob, 4)).otherwise(0.0),
    )


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return labelled byte spans: ``doc_id``, ``start``, ``end`` (exclusive) and ``lang``. Null texts have none."""
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})

    @F.arrow_udf("array<struct<start: long, end: long, lang: string>>")
    def predict_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                spans
                for batch in _iter_text_batches(texts)
                for spans in model.spans(batch)
            ],
            pa.list_(span_type),
        )

    return docs.select(
        "doc_id", predict_spans.asNondeterministic()(_text_bytes()).alias("runs")
    ).select("doc_id", F.inline("runs"))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: all model languages) with at least ``min_score``.

    Texts with no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    predictions = with_language(pack_rows(docs, text=F.col("text")), model)
    is_allowed = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return unpack_rows(predictions.filter(is_allowed & (F.col("score") >= min_score)))


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _text_bytes() -> Column:
    return whole_text("text").cast("binary")


def _window_counts(texts: Sequence[bytes]) -> np.ndarray:
    return np.array([-(-len(text) // WINDOW_BYTES) for text in texts], np.int64)


def _iter_text_batches(texts: pa.Array) -> Iterator[list[bytes]]:
    sizes = byte_lengths(texts) + WINDOW_BYTES
    return (
        texts[batch].to_pylist()
        for batch in bounded_slices(sizes, 16 * MAX_BATCH_WINDOWS * WINDOW_BYTES)
    )


def _training_batches(
    texts: Sequence[bytes], labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows indefinitely. Windows that overrun their text are padded, as in inference."""
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.int16)
    offsets = sizes_to_offsets([len(text) for text in texts])
    while True:
        rows = rng.integers(len(texts), size=TRAINING_BATCH_SIZE)
        positions = (
            rng.integers(offsets[rows], offsets[rows + 1])
            + np.arange(TRAINING_WINDOW_BYTES)[:, None]
        )
        yield np.where(
            positions < offsets[rows + 1], data.take(positions, mode="clip"), PAD
        ), labels[rows]
