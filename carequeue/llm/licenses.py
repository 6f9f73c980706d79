"""License detection with a positional inverted index of rare words, using only built-in Spark functions.

A template's *anchors* are its words with the highest inverse document frequency (IDF) in the corpus. The index maps
each anchor to the templates that contain it and its positions in them. Each anchor found in a text votes for a template
start position. When two votes agree, the template's required phrases are verified.

The index is a small hash table whose size depends only on the templates. It is embedded in the query plan, so texts
are never shuffled.
"""

from __future__ import annotations

import math
import string
import zlib
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    concat,
    contains,
    crc32,
    explode_outer,
    flatten,
    forall,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from carequeue.functions.columns import null_as_false, alias_columns
from carequeue.llm.expressions import nested_literal, bind_once
from carequeue.llm.license_templates import TEMPLATES, WORD_PATTERN, Template

# For fuzzy-matched templates: the number of words per additional anchor, and the number of inserted words tolerated.
_WORDS_PER_ANCHOR, _SLACK_WORDS = 3, 12
# A vote is a packed integer: the template index in the high bits and the start (possibly negative) in the low bits.
_START_BITS = 33
_START_OFFSET = 1 << (_START_BITS - 1)
_TEMPLATE_TYPE = (
    "array<struct<label string, length int, slack int, quorum int, phrases array<string>, "
    "shares array<struct<word string, share double>>>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.6,
    text_column: str = "text",
) -> DataFrame:
    """Scan each full text and add ``n_words`` and its license ``matches``, sorted by template and start position.

    Each match has a ``template`` (index into ``templates``), ``label``, ``start`` (zero-based word offset) and
    ``score`` (the IDF-weighted fraction of template words present). Exact occurrences always match and score 1.
    A modified occurrence matches if two of its anchors keep their relative offset and it scores at least ``min_score``.
    Null text is treated as empty. All rows are preserved, including duplicates, and empty input returns no rows. All
    columns are preserved, except that existing ``n_words`` and ``matches`` columns are replaced.
    """
    index = _TemplateIndex(
        templates, compute_word_idf(documents, templates, text_column)
    )

    def scan(words: Column) -> Column:
        return struct(
            *alias_columns(
                n_words=size(words).cast("long"),
                matches=index.matches(words, min_score),
            )
        )

    # Inlining a single-element array prevents Spark from re-evaluating the scan for each reference to the result.
    scan_result = inline_outer(transform(array(_words(text_column)), scan))
    return documents.drop("n_words", "matches").select("*", scan_result)


def compute_word_idf(
    documents: DataFrame, templates: Sequence[Template], text_column: str = "text"
) -> dict[str, float]:
    """Compute the inverse document frequency of each template word across all rows."""
    vocabulary = sorted({word for template in templates for word in template.words})
    matched_words = array_intersect(
        _words(text_column), nested_literal(vocabulary, "array<string>")
    )
    frequencies = dict(
        documents.select(explode_outer(matched_words).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    num_documents = documents.count()
    return {
        word: math.log((num_documents + 2) / (frequencies.get(word, 0) + 1))
        for word in vocabulary
    }


def _words(text_column: str) -> Column:
    lowercased = translate(
        coalesce(text_column, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


class _TemplateIndex:
    """Inverted index of anchor words, with the metadata needed to verify each template."""

    def __init__(self, templates: Sequence[Template], idf: Mapping[str, float]) -> None:
        postings = defaultdict(list)
        template_metadata = []
        for template_index, template in enumerate(templates):
            words = template.words
            is_fuzzy = bool(template.key_phrases)
            ranked_words = sorted(
                enumerate(words), key=lambda entry: (-idf[entry[1]], -len(entry[1]))
            )
            for pos, word in ranked_words[
                : 2 + is_fuzzy * len(words) // _WORDS_PER_ANCHOR
            ]:
                postings[word].append(
                    (template_index << _START_BITS) + _START_OFFSET - pos
                )
            distinct_words = sorted(set(words))
            total_idf = sum(idf[word] for word in distinct_words)
            template_metadata.append(
                {
                    "label": template.label,
                    "length": len(words),
                    "slack": is_fuzzy * _SLACK_WORDS,
                    "quorum": min(2, len(words)),
                    "phrases": [f" {phrase} " for phrase in template.mandatory],
                    "shares": [
                        {"word": f" {word} ", "share": idf[word] / total_idf}
                        for word in distinct_words
                    ],
                }
            )
        self._anchors = sorted(postings)
        # Spark map lookups are linear scans, so bucket the anchors into small maps by their CRC32 checksum.
        buckets = [{} for _ in range(len(postings) + 1)]
        for word, votes in postings.items():
            buckets[zlib.crc32(word.encode()) % len(buckets)][word] = votes
        self._buckets = nested_literal(buckets, "array<map<string, array<long>>>")
        self._templates = nested_literal(template_metadata, _TEMPLATE_TYPE)

    def matches(self, words: Column, min_score: float) -> Column:
        anchor_positions = array_compact(
            transform(words, lambda word, pos: when(word.isin(self._anchors), pos))
        )
        votes = transform(
            anchor_positions,
            lambda pos: transform(self._postings(words[pos]), lambda vote: vote + pos),
        )
        candidates = bind_once(sort_array(flatten(votes)), self._agreeing)
        verified = transform(candidates, lambda vote: self._verify(words, vote))
        return bind_once(
            F.filter(verified, lambda match: match["score"] >= min_score),
            self._without_echoes,
        )

    def _postings(self, anchor: Column) -> Column:
        return self._buckets[(crc32(anchor) % (len(self._anchors) + 1)).cast("int")][
            anchor
        ]

    def _agreeing(self, votes: Column) -> Column:
        def has_quorum(vote: Column, i: Column) -> Column:
            return (
                get(
                    votes,
                    i + self._templates[_extract_template_index(vote)]["quorum"] - 1,
                )
                == vote
            )

        return array_distinct(F.filter(votes, has_quorum))

    def _verify(self, words: Column, vote: Column) -> Column:
        """Build the candidate match for a vote. Its score is null if a required phrase is missing."""
        template = self._templates[_extract_template_index(vote)]
        start = (vote % (1 << _START_BITS) - _START_OFFSET).cast("int")
        window_start = greatest(start - template["slack"], lit(0))
        window_end = start + template["length"] + template["slack"]

        def score_passage(passage: Column) -> Column:
            missing_words = F.filter(
                template["shares"], lambda entry: ~contains(passage, entry["word"])
            )
            coverage = aggregate(
                missing_words, lit(1.0), lambda acc, entry: acc - entry["share"]
            )
            return when(
                forall(template["phrases"], lambda phrase: contains(passage, phrase)),
                coverage,
            )

        passage = concat(
            lit(" "),
            array_join(
                F.slice(words, window_start + 1, window_end - window_start), " "
            ),
            lit(" "),
        )
        match_fields = alias_columns(
            template=_extract_template_index(vote),
            label=template["label"],
            start=greatest(start, lit(0)),
        )
        return struct(*match_fields, bind_once(passage, score_passage).alias("score"))

    def _without_echoes(self, matches: Column) -> Column:
        """Deduplicate matches, keeping the first. Edits shift later anchors, so a notice can match at several starts."""

        def is_first(match: Column, i: Column) -> Column:
            previous = get(matches, i - 1)
            template = self._templates[match["template"]]
            max_shift = least(template["slack"], template["length"] - 1)
            return ~null_as_false(
                (previous["template"] == match["template"])
                & (match["start"] - previous["start"] <= max_shift)
            )

        return F.filter(matches, is_first)


def _extract_template_index(vote: Column) -> Column:
    return shiftright(vote, _START_BITS).cast("int")
