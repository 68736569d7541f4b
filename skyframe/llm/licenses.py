"""License notices in documents, by an exact set-similarity join of text blocks with templates.

A text is cut into blocks of neighbouring words that overlap by half.  A block matches
a template if it holds at least ``THRESHOLD`` of the template's distinct words.  Every
pair that does is found, without comparing all pairs:

* prefix filter: words are ordered by how often they occur in all documents, rarest
  first.  A match must hold one of the template's first words, as many as it may miss
  and one more.  Blocks without any of those are never looked at.
* length filter: a match has at least as many words of templates as it needs in common.
* positional filter: these must come at or after the first common word in that order.

The join runs where the texts are, against the index of all templates; only the word
counts are shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.llm.words import PUNCTUATION, Block, Words, blocks, split

THRESHOLD = 0.9
#: Words of a block; templates have at most half as many, so that each lies whole in one block.
BLOCK = 64
#: The templates' index goes to every task; this bounds it.
MAX_TEMPLATES = 10_000
#: Blocks compared at once.
CHUNK = 4096

#: Phrases that count wherever their words stand consecutively, with their labels.
PHRASES = [
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
]

#: Opening sentences of common public licenses and usual notices that refer to them, with their labels.
TEMPLATES = [
    ("Licensed under the Apache License, Version 2.0", "apache"),
    ("you may not use this file except in compliance with the License. You may obtain a copy of the License at", "apache"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "bsd"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License", "cc-by"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", "gpl"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("Released under the MIT License", "mit"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License", "mpl"),
    ("This is free and unencumbered software released into the public domain", "public-domain"),
]

FOUND = "struct<n_words:long,phrases:array<struct<label:string,word:long>>,blocks:array<struct<label:string,word:long,share:double>>>"


def lowered_words(block: Block) -> Words:
    """Words of letters, digits and all characters outside ASCII, with A-Z lower-cased."""
    capital = (block.data >= ord("A")) & (block.data <= ord("Z"))
    return split(replace(block, data=block.data + capital * np.uint8(32)), PUNCTUATION)


def _hashes(text: str) -> np.ndarray:
    return lowered_words(next(blocks(pa.array([text])))).hashes


@dataclass
class Index:
    """Templates over their vocabulary, which is sorted by hash; `order` has each word's rank, rarest first.

    Template t needs need[t] of its words.  lead[r] lists the templates that have the
    word of rank r among their first ones.  bits[t, r] marks the place of that word in
    the template, 0 if it isn't there; the last column is for words of no template.
    """

    vocabulary: np.ndarray
    order: np.ndarray
    labels: list[str]
    sizes: np.ndarray
    need: np.ndarray
    lead: dict[int, list[int]]
    bits: np.ndarray

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """Rank of each word; the size of the vocabulary for words of no template."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, self.order[at], len(self.vocabulary))


def build_index(templates: list[tuple[str, str]], threshold: float, counts: dict[int, int]) -> Index:
    """Index of `templates` (text, label); `counts` says how often each word, by hash, occurs in the documents."""
    sets = [np.unique(_hashes(text)) for text, _ in templates]
    if len(templates) > MAX_TEMPLATES or any(not 0 < len(s) <= BLOCK // 2 for s in sets):
        raise ValueError(f"at most {MAX_TEMPLATES} templates of 1 to {BLOCK // 2} different words")
    vocabulary = np.unique(np.concatenate(sets))
    order = np.empty(len(vocabulary), np.int64)
    order[sorted(range(len(vocabulary)), key=lambda i: (counts.get(int(vocabulary[i]), 0), int(vocabulary[i])))] = np.arange(len(vocabulary))
    sizes = np.array([len(s) for s in sets])
    need = np.array([ceil(threshold * n - 1e-9) for n in sizes])
    lead, bits = defaultdict(list), np.zeros((len(sets), len(vocabulary) + 1), np.uint64)
    for t, words in enumerate(sets):
        ranks = np.sort(order[np.searchsorted(vocabulary, words)])
        bits[t, ranks] = np.uint64(1) << np.arange(len(ranks), dtype=np.uint64)
        for r in ranks[: sizes[t] - need[t] + 1]:
            lead[int(r)].append(t)
    return Index(vocabulary, order, [label for _, label in templates], sizes, need, dict(lead), bits)


def word_counts(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """How often each word of a vocabulary of hashes occurs in all texts of `docs` (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                hashes = lowered_words(block).hashes
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                total += np.bincount(np.where(vocabulary[at] == hashes, at, len(vocabulary)), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(total[:-1])], ["word", "n"])

    found = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {int(vocabulary[r["word"]]): r["n"] for r in found}


def matching_blocks(words: Words, index: Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of a block and a template that match: the block's first word, the template, the share of its words found."""
    ranks = index.ranks(words.hashes)
    nothing = len(index.vocabulary)
    leading = np.zeros(nothing + 1, bool)
    leading[list(index.lead)] = True
    hits = np.flatnonzero(leading[ranks])
    if not len(hits):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    text = np.searchsorted(words.first, hits, "right") - 1
    within = hits - words.first[text]
    lists = [index.lead[int(r)] for r in ranks[hits]]
    number = np.array([len(x) for x in lists])
    template = np.concatenate(lists)
    start, end, rank = (np.repeat(x, number) for x in (words.first[text] + within // (BLOCK // 2) * (BLOCK // 2), words.first[text + 1], ranks[hits]))
    # A word lies in the block that starts in its own half and in the one before.
    before = start - BLOCK // 2 >= np.repeat(words.first[text], number)
    pairs = np.unique(
        np.stack([np.concatenate([start, start[before] - BLOCK // 2]), *(np.concatenate([x, x[before]]) for x in (template, rank, end))]), axis=1
    )
    first = np.concatenate([[True], (np.diff(pairs[:2]) != 0).any(axis=0)])  # the rarest common word of each pair
    start, template, rank, end = pairs[:, first]
    out = []
    for low in range(0, len(start), CHUNK):
        s, t, r, e = (x[low : low + CHUNK] for x in (start, template, rank, end))
        at = s[:, None] + np.arange(BLOCK)
        held = np.where(at < e[:, None], ranks[np.minimum(at, len(ranks) - 1)], nothing)
        left = ((held >= r[:, None]) & (held < nothing)).sum(axis=1) >= index.need[t]
        s, t, held = s[left], t[left], held[left]
        common = np.bitwise_count(np.bitwise_or.reduce(index.bits[t[:, None], held], axis=1)).astype(np.int64)
        found = common >= index.need[t]
        out.append((s[found], t[found], common[found] / index.sizes[t[found]]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def phrase_places(words: Words, phrases: list[tuple[np.ndarray, str]]) -> tuple[np.ndarray, np.ndarray]:
    """First word of every place where a phrase stands inside one text, in order, and the phrase."""
    last = np.repeat(words.first[1:], words.counts)
    places, which = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for p, (phrase, _) in enumerate(phrases):
        at = np.flatnonzero(words.hashes == phrase[0])
        at = at[at + len(phrase) <= last[at]]
        for k in range(1, len(phrase)):
            at = at[words.hashes[at + k] == phrase[k]]
        places.append(at)
        which.append(np.full(len(at), p))
    place, which = np.concatenate(places), np.concatenate(which)
    order = np.argsort(place, kind="stable")
    return place[order], which[order]


def _lists(first: np.ndarray, at: np.ndarray, labels: pa.Array, **more: np.ndarray) -> pa.ListArray:
    """For each text, its entries: label, word (counted from the text's start) and others."""
    text = np.searchsorted(first, at, "right") - 1
    entries = pa.StructArray.from_arrays([labels, pa.array(at - first[text]), *map(pa.array, more.values())], ["label", "word", *more])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(first))).astype(np.int32)), entries)


def find_licenses(
    docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, phrases: list[tuple[str, str]] = PHRASES, threshold: float = THRESHOLD, name: str = "licenses"
) -> DataFrame:
    """Add column `name` to `docs`, for its whole column `text`: n_words, phrases and blocks.

    phrases has every place of a phrase: its label and first word.  blocks has every
    block that matches a template: the template's label, the block's first word and the
    share of the template's words in it.  Words count from 0.  NULL counts as empty,
    and empty texts have no words.
    """
    vocabulary = np.unique(np.concatenate([_hashes(text) for text, _ in templates]))
    index = build_index(templates, threshold, word_counts(docs, vocabulary))
    known = [(_hashes(text), label) for text, label in phrases]

    @F.arrow_udf(FOUND)
    def scan(column: pa.Array) -> pa.Array:
        parts = []
        for block in blocks(column):
            words = lowered_words(block)
            place, which = phrase_places(words, known)
            start, template, share = matching_blocks(words, index)
            spoken = pa.array([known[p][1] for p in which], pa.string())
            matched = pa.array([index.labels[t] for t in template], pa.string())
            lists = [_lists(words.first, place, spoken), _lists(words.first, start, matched, share=share)]
            parts.append(pa.StructArray.from_arrays([pa.array(words.counts), *lists], ["n_words", "phrases", "blocks"]))
        kind = pa.struct(
            [("n_words", pa.int64()), ("phrases", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())])))]
            + [("blocks", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("share", pa.float64())])))]
        )
        return pa.chunked_array(parts, kind).combine_chunks() if parts else pa.array([], kind)

    return docs.withColumn(name, scan(F.coalesce("text", F.lit(""))))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, the places of license phrases, and the labels of phrases and of matching templates.

    score is the largest share of a template's words found in one block, 1 where a phrase
    stands, and 0 without labels.
    """
    found = find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    phrases, blocks_ = F.col("licenses.phrases"), F.col("licenses.blocks")

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id",
        "licenses.n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["word"]).alias("first_word"),
        F.array_max(phrases["word"]).alias("last_word"),
        joined(phrases["label"]).alias("base_labels"),
        joined(F.concat(phrases["label"], blocks_["label"])).alias("labels"),
        F.when(F.size(phrases) > 0, 1.0).otherwise(F.coalesce(F.array_max(blocks_["share"]), F.lit(0.0))).alias("score"),
    )
