"""Licence notice detection using a positional inverted index of rare words.

The first pass computes the document frequency of each licence word. Each notice is then indexed by
its rarest words and their positions. The second pass looks up those words in each document. In a
true match, all words imply the same start position, so postings are intersected by grouping on that
position. A candidate is accepted only if all its key phrases also align. Texts are never shuffled,
only the hits from documents that contain a key phrase.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    inline,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    transform,
)

from lapsewise.execution import checkpoint, create_local_df
from lapsewise.llm.batches import (
    Columns,
    iter_chunks,
    list_array,
    map_batches,
    map_chunks,
)
from lapsewise.llm.corpus import with_surrogate_key
from lapsewise.llm.license_notices import MENTIONS, NOTICES, Notice
from lapsewise.llm.words import WordSpans, split_words

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_HITS_SCHEMA = "array<struct<term: int, position: long>>"
_POSTINGS_SCHEMA = "notice int, label string, required int, term int, place int, weight double, is_key boolean"


@dataclass(frozen=True)
class LicenseRules:
    """Notices and mentions to detect, and the thresholds for matching a notice.

    Each notice is indexed by its top ``rare_words`` words by inverse document frequency (IDF). It
    matches when words accounting for at least ``least_score`` of their total IDF occur at the
    expected positions, within a tolerance of ``slack`` inserted or missing words. The notices are
    broadcast.
    """

    notices: Sequence[Notice] = NOTICES
    mentions: Mapping[str, str] = field(default_factory=lambda: MENTIONS)
    rare_words: int = 12
    least_score: float = 0.6
    slack: int = 4

    def __post_init__(self) -> None:
        if self.slack < 1:
            raise ValueError("slack must be at least one word")


def _tokenize(texts: pa.Array) -> WordSpans:
    return split_words(pc.ascii_lower(texts), _SEPARATORS)


class _Lexicon:
    """Assigns term ids to the words and phrases in the rules, numbering words first."""

    def __init__(self, rules: LicenseRules) -> None:
        key_phrases = [
            phrase for notice in rules.notices for phrase in notice.key_phrases
        ]
        phrases = list(dict.fromkeys([*rules.mentions, *key_phrases]))
        texts = pa.array(
            [*phrases, *(notice.text for notice in rules.notices)], pa.string()
        )
        self.words = pa.array(np.unique(_tokenize(texts).hashes()))
        self.phrase_terms = {
            phrase: len(self.words) + i for i, phrase in enumerate(phrases)
        }
        self._phrases = {
            term: self.spell(phrase) for phrase, term in self.phrase_terms.items()
        }

    def terms_of(self, words: WordSpans) -> np.ndarray:
        """Return the term id of each word, or -1 if it is out of vocabulary."""
        return pc.index_in(words.hashes(), self.words).fill_null(-1).to_numpy()

    def spell(self, text: str) -> list[int]:
        """Tokenize a text and encode its words as term ids."""
        return self.terms_of(_tokenize(pa.array([text]))).tolist()

    def find_phrases(
        self, terms: np.ndarray, doc_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return term ids and start offsets of phrase matches that do not span documents."""
        candidates = np.flatnonzero(
            np.isin(terms, [first for first, *_ in self._phrases.values()])
        )
        matches = []
        for phrase_tokens in self._phrases.values():
            starts = candidates[candidates + len(phrase_tokens) <= len(terms)]
            for offset, term in enumerate(phrase_tokens):
                starts = starts[terms[starts + offset] == term]
            matches.append(
                starts[doc_idx[starts] == doc_idx[starts + len(phrase_tokens) - 1]]
            )
        return np.repeat(list(self._phrases), list(map(len, matches))), np.concatenate(
            matches
        )


def _compute_idf(docs: DataFrame, lexicon: _Lexicon) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each licence word over all documents."""
    vocab_size = len(lexicon.words)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # The last element holds the total document count.
        doc_freqs = np.zeros(vocab_size + 1, np.int64)
        for chunk in iter_chunks(batches):
            words = _tokenize(chunk["text"])
            terms = lexicon.terms_of(words)
            pairs = pc.unique(
                (words.owners * vocab_size + terms)[terms >= 0]
            ).to_numpy()
            doc_freqs += np.append(
                np.bincount(pairs % vocab_size, minlength=vocab_size), len(chunk)
            )
        yield {"term": np.arange(vocab_size + 1), "documents": doc_freqs}

    partial_counts = map_batches(
        docs.select("text"), count_doc_freqs, "term long, documents long"
    )
    totals = Counter(dict(partial_counts.groupBy("term").sum("documents").collect()))
    return (
        np.log(
            (1 + totals[vocab_size])
            / (1 + np.array([totals[term] for term in range(vocab_size)]))
        )
        + 1
    )


def _build_postings(
    spark: SparkSession, rules: LicenseRules, lexicon: _Lexicon, idf: np.ndarray
) -> tuple[DataFrame, list[int]]:
    """Return postings for each notice's rare words and key phrases, plus the rare term ids."""
    postings, rare_terms = [], set()
    for notice_id, notice in enumerate(rules.notices):
        terms = lexicon.spell(notice.text)
        positions = np.argsort(-idf[terms], kind="stable")[: rules.rare_words].tolist()
        total_idf = sum(idf[terms[pos]] for pos in positions)
        entries = [
            (terms[pos], pos, idf[terms[pos]] / total_idf, False) for pos in positions
        ]
        rare_terms.update(terms[pos] for pos in positions)
        for phrase in notice.key_phrases:
            tokens = lexicon.spell(phrase)
            starts = [
                i for i in range(len(terms)) if terms[i : i + len(tokens)] == tokens
            ]
            if not starts:
                raise ValueError(
                    f"the notice of {notice.label} lacks its key phrase {phrase!r}"
                )
            entries.append((lexicon.phrase_terms[phrase], starts[0], 0.0, True))
        postings += [
            (notice_id, notice.label, len(notice.key_phrases), *entry)
            for entry in entries
        ]
    return create_local_df(spark, _POSTINGS_SCHEMA, postings), sorted(rare_terms)


def _find_term_hits(
    keyed_docs: DataFrame, lexicon: _Lexicon, rare_terms: Sequence[int]
) -> DataFrame:
    """Return each document's word count and the positions of its phrases and rare words."""

    def find_hits(chunk: pa.RecordBatch) -> Columns:
        words = _tokenize(chunk["text"])
        terms = lexicon.terms_of(words)
        doc_idx = words.owners
        phrases, phrase_starts = lexicon.find_phrases(terms, doc_idx)
        # A document without a key phrase cannot match any notice, so skip its words.
        has_phrase = np.bincount(doc_idx[phrase_starts], minlength=len(chunk)) > 0
        rare_idx = np.flatnonzero(has_phrase[doc_idx] & np.isin(terms, rare_terms))
        hit_idx = np.concatenate([phrase_starts, rare_idx])
        order = np.argsort(hit_idx)
        hits = pa.StructArray.from_arrays(
            [
                np.concatenate([phrases, terms[rare_idx]]),
                hit_idx - words.offsets[doc_idx[hit_idx]],
            ],
            ["term", "position"],
        )
        return {
            "key": chunk["key"],
            "doc_id": chunk["doc_id"],
            "n_words": words.counts,
            "hits": list_array(
                hits.take(order), np.searchsorted(hit_idx[order], words.offsets)
            ),
        }

    schema = f"key long, doc_id long, n_words long, hits {_HITS_SCHEMA}"
    return map_chunks(keyed_docs.drop("row"), find_hits, schema)


def _verify_notices(
    hits: DataFrame, postings: DataFrame, rules: LicenseRules
) -> DataFrame:
    # Assign each hit to two adjacent bands so that starts at most `slack` apart always share one.
    band = floor((col("position") - col("place")) / rules.slack)
    banded_hits = (
        hits.select("key", inline("hits"))
        .repartition("key")
        .join(broadcast(postings), "term")
        .withColumn("band", explode(array(band, band + 1)))
        .drop("position")
        .distinct()
    )
    candidates = banded_hits.groupBy("key", "notice", "label", "required", "band").agg(
        F.round(F.sum("weight"), 9).alias("score"), count_if("is_key").alias("phrases")
    )
    return (
        candidates.filter(col("score") >= rules.least_score)
        .filter(col("phrases") == col("required"))
        .groupBy("key", "label")
        .agg(F.max("score").alias("score"))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("label", "score"))).alias("notices"))
    )


def scan_licenses(docs: DataFrame, rules: LicenseRules = LicenseRules()) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the licence ``mentions`` and ``notices`` for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z are lowercased.
    A mention has a ``label`` and the zero-based ``position`` of its first word. A notice has a
    ``label`` and its best ``score`` between 0 and 1. Null or empty texts have neither. Repeated
    rows and rows with a null id are scanned normally and count towards document frequencies.
    """
    keyed_docs = with_surrogate_key(docs)
    lexicon = _Lexicon(rules)
    idf = _compute_idf(keyed_docs, lexicon)
    postings, rare_terms = _build_postings(docs.sparkSession, rules, lexicon, idf)
    hits = checkpoint(_find_term_hits(keyed_docs, lexicon, rare_terms))

    mention_terms = [lexicon.phrase_terms[phrase] for phrase in rules.mentions]
    labels = map_from_arrays(lit(mention_terms), lit(list(rules.mentions.values())))
    mentions = transform(
        F.filter("hits", lambda hit: hit["term"].isin(mention_terms)),
        lambda hit: struct(
            labels[hit["term"]].alias("label"), hit["position"].alias("position")
        ),
    )
    return hits.join(_verify_notices(hits, postings, rules), "key", "left").select(
        "doc_id",
        "n_words",
        mentions.alias("mentions"),
        coalesce("notices", array()).alias("notices"),
    )
