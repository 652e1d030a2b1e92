"""Detect the licence of every file in a set of repositories.

Headers, other notices and licence files are matched to templates by cosine similarity of sparse
TF-IDF vectors. A file that declares no licence inherits one from the nearest licence file in its
own folder or an ancestor.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from forecourt.functions.columns import let
from forecourt.llm.licence_templates import RESERVED, TEMPLATES
from forecourt.llm.workers import chunked_udf, text_or_empty
from forecourt.operators.skew import join_lookup
from forecourt.sources.workspace import materialize

MIN_SIMILARITY = 0.7
MAX_TEMPLATE_CHARS = 32 << 20
MAX_PARAGRAPHS = 5
UNKNOWN = "Unknown"

_SIMILARITY_TOLERANCE = 1e-9
# Keywords that often delimit an embedded notice. They add candidate passages but never remove any.
_NOTICE_EDGE = re.compile(
    r"(?i)licen[cs]|copyright|rights reserved|public domain|permission|redistribut|gpl|cc.by|cc0"
)
_LICENCE_FILE = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.\d+)*)?(\.(md|rst|txt|lesser))?\z"
)
_TERM = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
_SENTENCE_END = re.compile(r"(?<=[^\W\d_]{2}[.;])\s|(?<=\d\.)\s|\n")


class Match(NamedTuple):
    """A matched licence, its cosine similarity, and a score for how much template text matched."""

    licence: str
    similarity: float
    evidence: float


class TemplateIndex:
    """An inverted index of L2-normalised template TF-IDF vectors over unigrams and bigrams.

    Document frequency is the number of licences that use a term. Out-of-vocabulary terms get the
    maximum IDF, so unrelated text lowers the similarity.
    """

    def __init__(self, templates: Sequence[tuple[str, str]]) -> None:
        self._licences = [licence for licence, _ in templates]
        term_counts = [_count_terms(text) for _, text in templates]
        pairs = zip(self._licences, term_counts, strict=True)
        doc_freq = Counter(
            term
            for _, term in {(name, term) for name, terms in pairs for term in terms}
        )
        self._rarest = 1 + math.log(1 + len(set(self._licences)))
        self._rarity = {
            term: self._rarest - math.log(1 + n) for term, n in doc_freq.items()
        }
        self._norms, postings = [], defaultdict(dict)
        for template_id, vector in enumerate(map(self._weigh, term_counts)):
            self._norms.append(math.hypot(*vector.values()))
            for term, weight in vector.items():
                postings[term][template_id] = weight / self._norms[-1]
        self._postings = {
            term: (np.array(list(weights)), np.array(list(weights.values())))
            for term, weights in postings.items()
        }
        self._cues: dict[float, set[str]] = {}

    def _weigh(self, term_counts: Counter) -> dict[str, float]:
        get_idf, max_idf = self._rarity.get, self._rarest
        return {
            term: (1 + math.log(n)) * get_idf(term, max_idf)
            for term, n in term_counts.items()
        }

    def cosines(self, passage: str) -> np.ndarray:
        """Return the cosine similarity between the passage and each template."""
        vector = self._weigh(_count_terms(passage))
        dot_products = np.zeros(len(self._licences))
        for term in filter(self._postings.__contains__, vector):
            template_ids, weights = self._postings[term]
            dot_products[template_ids] += vector[term] * weights
        return dot_products / (math.hypot(*vector.values()) or 1)

    def cues(self, min_similarity: float) -> set[str]:
        """Return prefilter keywords. A passage needs one to reach a positive ``min_similarity``.

        Cosine similarity is bounded by the norm of the template vector over the shared terms. For
        each template, the longest words are selected until the norm over the terms that contain no
        keyword falls below the threshold.
        """
        if min_similarity not in self._cues:
            keywords = set()
            terms_by_template = defaultdict(list)
            for term, posting in self._postings.items():
                for template_id, weight in zip(*posting, strict=True):
                    terms_by_template[template_id].append((term.split(), weight**2))
            for template_terms in sorted(terms_by_template.values(), key=len):
                weight_by_word, squared_norm = Counter(), 0.0
                for words, squared_weight in template_terms:
                    if keywords.isdisjoint(words):
                        weight_by_word[
                            max((len(word), word) for word in words)
                        ] += squared_weight
                for (_, word), squared_weight in sorted(weight_by_word.items()):
                    squared_norm += squared_weight
                    if _can_reach_similarity(squared_norm, min_similarity):
                        keywords.add(word)
            self._cues[min_similarity] = keywords
        return self._cues[min_similarity]

    def _most_shared(self, text: str) -> float:
        """Return the largest squared norm of any template vector over the terms in the text."""
        squared_norms = np.zeros(len(self._licences))
        for term in self._postings.keys() & _count_terms(text).keys():
            template_ids, weights = self._postings[term]
            squared_norms[template_ids] += weights**2
        return squared_norms.max()

    def identify(self, text: str, min_similarity: float) -> Match | None:
        """Return the best match, or None. Any licence takes priority over "All rights reserved"."""
        keywords, matches = self.cues(min_similarity), []

        def has_keyword(passage: str) -> bool:
            return not keywords.isdisjoint(_words(passage))

        if not has_keyword(text) or not _can_reach_similarity(
            self._most_shared(text), min_similarity
        ):
            return None
        for passage in set(_iter_candidate_passages(text, has_keyword)):
            cosines = self.cosines(passage)
            best = int(cosines.argmax())
            if (cosine := min(float(cosines[best]), 1.0)) >= min_similarity:
                matches.append(
                    Match(self._licences[best], cosine, cosine**2 * self._norms[best])
                )
        return max(
            matches, key=lambda m: (m.licence != RESERVED, m.evidence, m), default=None
        )


def scan_licences(
    files_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Match files (doc_id, repository, path, text) against (licence, text) templates.

    Returns doc_id, repository, path, ``licence``, ``similarity``, ``licence_path`` (the declaring
    file) and ``inherited``. Notices are detected anywhere in the text. A file without one inherits
    from the nearest folder, including its own, that has a licence file. If that folder has several,
    the most similar is used, with ties broken by descending path. A licence file that matches no
    template is ``UNKNOWN`` and still overrides those in ancestor folders. If no licence applies,
    the last four columns are null.

    Null text is treated as empty. Files with a null repository or path are excluded from
    inheritance. Each input row produces one output row, including duplicates. Other columns are
    ignored. The text column is never shuffled.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"templates are sent to every worker, so at most {MAX_TEMPLATE_CHARS} fit"
        )
    scanned_df = materialize(
        _detect_declared_licences(files_df, TemplateIndex(templates), min_similarity)
    )
    join_keys = ["repository", "folder"]
    folder_licences_df = (
        scanned_df.filter("is_licence_file")
        .groupBy(*join_keys)
        .agg(F.max("own").alias("above"))
    )
    ancestors_df = (
        scanned_df.filter(col("own").isNull())
        .select("repository", col("folder").alias("start"))
        .distinct()
        .select(
            "*", posexplode(_ancestor_folders(col("start"))).alias("depth", "folder")
        )
    )
    inherited_df = materialize(
        join_lookup(
            ancestors_df, materialize(folder_licences_df), join_keys, "inner", ["start"]
        )
        .groupBy("repository", col("start").alias("folder"))
        .agg(max_by("above", "depth").alias("above"))
    )
    resolved_licence = coalesce("own", "above")
    return join_lookup(
        scanned_df, inherited_df, join_keys, "left", ["doc_id", "path"]
    ).select(
        "doc_id",
        "repository",
        "path",
        *(
            resolved_licence[name].alias(name)
            for name in ("licence", "similarity", "licence_path")
        ),
        when(resolved_licence.isNotNull(), col("own").isNull()).alias("inherited"),
    )


def _detect_declared_licences(
    files_df: DataFrame, index: TemplateIndex, min_similarity: float
) -> DataFrame:
    # Cache the keywords on the driver so they are computed once and broadcast with the index.
    index.cues(min_similarity)
    index_bc = files_df.sparkSession.sparkContext.broadcast(index)

    def identify_batch(texts: pa.Array) -> pa.Array:
        matches = (
            index_bc.value.identify(text, min_similarity) for text in texts.to_pylist()
        )
        rows = [match[:2] if match else (None, None) for match in matches]
        return pa.array(
            rows, pa.struct([("licence", pa.string()), ("similarity", pa.float64())])
        )

    identify_udf = chunked_udf(
        files_df.sparkSession, identify_batch, "licence string, similarity double"
    )
    match = identify_udf(text_or_empty("text"))
    path = col("path")
    is_licence_file = path.rlike(_LICENCE_FILE)
    declared_licence = struct(
        match["similarity"].alias("similarity"),
        path.alias("licence_path"),
        coalesce(match["licence"], lit(UNKNOWN)).alias("licence"),
    )
    path_parts = split(regexp_extract(path, r"(?s)\A(.*)/", 1), "/")
    return files_df.select(
        "doc_id",
        "repository",
        "path",
        array_join(F.filter(path_parts, lambda part: ~part.isin("", ".")), "/").alias(
            "folder"
        ),
        is_licence_file.alias("is_licence_file"),
        when(match["licence"].isNotNull() | is_licence_file, declared_licence).alias(
            "own"
        ),
    )


def _ancestor_folders(folder: Column) -> Column:
    """Return every folder path from the root (an empty string) to ``folder``, inclusive."""

    def build_prefixes(path_parts: Column) -> Column:
        depths = sequence(lit(0), size(path_parts))
        return transform(
            depths, lambda depth: array_join(F.slice(path_parts, 1, depth), "/")
        )

    return let(split(folder, "/"), build_prefixes)


def _can_reach_similarity(squared_norm: float, min_similarity: float) -> bool:
    return math.sqrt(squared_norm) >= min_similarity - _SIMILARITY_TOLERANCE


def _words(text: str) -> list[str]:
    return _TERM.findall(text.lower().replace("licence", "license"))


def _count_terms(text: str) -> Counter:
    words = [word for word in _words(text) if word not in ("a", "the")]
    return Counter([*words, *map(" ".join, pairwise(words))])


def _iter_candidate_passages(
    text: str, has_keyword: Callable[[str], bool]
) -> Iterator[str]:
    """Yield candidate notices: sentences, lines and paragraph windows that contain a keyword."""
    paragraphs = [[]]
    for line in text.splitlines():
        if _TERM.search(line):
            paragraphs[-1].append(line)
        elif paragraphs[-1]:
            paragraphs.append([])
    paragraphs = ["\n".join(lines) for lines in paragraphs]
    for predicate in (has_keyword, _NOTICE_EDGE.search):
        paragraph_indices = [
            i for i, paragraph in enumerate(paragraphs) if predicate(paragraph)
        ]
        for paragraph_idx in paragraph_indices:
            lines = paragraphs[paragraph_idx].split("\n")
            line_indices = [i for i, line in enumerate(lines) if predicate(line)]
            yield from (lines[i] for i in line_indices)
            yield "\n".join(lines[line_indices[0] : line_indices[-1] + 2])
            yield from filter(
                has_keyword, _SENTENCE_END.split(paragraphs[paragraph_idx])
            )
            for window_size in range(1, MAX_PARAGRAPHS + 1):
                for start in range(
                    max(paragraph_idx + 1 - window_size, 0), paragraph_idx + 1
                ):
                    yield "\n".join(paragraphs[start : start + window_size])
        if paragraph_indices:
            yield "\n".join(
                paragraphs[paragraph_indices[0] : paragraph_indices[-1] + 1]
            )
