"""Finding license texts in documents by diagonal voting of word k-grams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.texts import fold_case

#: Short phrases that name a license, with their labels; they count wherever they stand.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Opening sentences of common public license notices, and the usual short ways to name a license, with their labels.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction": "mit",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at": "apache-2.0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation": "gpl",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "MIT License": "mit",
    "MIT licensed": "mit",
    "licensed under MIT": "mit",
    "released under MIT": "mit",
    "SPDX License Identifier MIT": "mit",
    "Apache License 2": "apache-2.0",
    "Apache License v2": "apache-2.0",
    "Apache License v2.0": "apache-2.0",
    "Apache License Version 2": "apache-2.0",
    "Apache Software License 2": "apache-2.0",
    "Apache Software License Version 2": "apache-2.0",
    "Apache 2 License": "apache-2.0",
    "Apache 2.0 License": "apache-2.0",
    "Apache 2.0 licensed": "apache-2.0",
    "licensed under Apache 2": "apache-2.0",
    "SPDX License Identifier Apache 2.0": "apache-2.0",
    "BSD License": "bsd",
    "BSD licensed": "bsd",
    "BSD style license": "bsd",
    "BSD 2 Clause": "bsd",
    "BSD 3 Clause": "bsd",
    "2 Clause BSD": "bsd",
    "3 Clause BSD": "bsd",
    "GNU GPL": "gpl",
    "GPL License": "gpl",
    "GPL licensed": "gpl",
    "GPL v2": "gpl",
    "GPL v3": "gpl",
    "GPL version": "gpl",
    "GPL 2.0": "gpl",
    "GPL 3.0": "gpl",
    "GPLv2 License": "gpl",
    "GPLv3 License": "gpl",
    "under the GPL": "gpl",
    "under GPLv2": "gpl",
    "under GPLv3": "gpl",
    "under the GPLv2": "gpl",
    "under the GPLv3": "gpl",
    "Creative Commons Attribution": "cc-by",
}

#: Everything in a text, lower-cased, that separates words.
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Word k-grams of this length vote for long templates; a shorter template is one k-gram.
GRAM_WORDS = 3

#: Diagonals this close count as one: that many words may be missing or inserted within a span.
NEIGHBOUR_WORDS = 2


def words_of(text: Column) -> Column:
    """The lower-cased words of a text: runs of digits, letters and non-ASCII characters."""
    return F.array_remove(F.split(fold_case(text), NOT_A_WORD), "")


def _gram(words: Column, at: Column, k: int) -> Column:
    return F.concat_ws(" ", *[F.get(words, at + i) for i in range(k)])


def _hash(words: Column, at: Column, k: int) -> Column:
    return F.xxhash64(F.lit(k), *[F.get(words, at + i) for i in range(k)])


def _grams(words: Column, k: int) -> Column:
    """The hashes of all k-grams, in order."""
    last = F.size(words) - k
    hashes = F.transform(words, lambda _, i: F.when(i <= last, _hash(words, i, k)))
    return F.when(last >= 0, F.slice(hashes, 1, F.greatest(last + 1, F.lit(1)))).otherwise(F.array().cast("array<long>"))


def _gram_row(k: Column, at: Column, gram_hash: Column, gram: Column) -> Column:
    return F.struct(k.alias("k"), at.alias("at"), gram_hash.cast("long").alias("hash"), gram.alias("words"))


def license_templates(spark: SparkSession, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """The k-grams of all templates: template number, label, exact, k, n_grams, position, hash and gram.

    ``exact`` templates are phrases whose words must all stand together.
    """
    rows = [(i, t, label, i < len(phrases)) for i, (t, label) in enumerate([*phrases.items(), *notices.items()])]
    templates = spark.createDataFrame(rows, "template int, text string, label string, exact boolean")
    templates = templates.withColumn("words", words_of(F.col("text"))).withColumn(
        "k", F.when(F.col("exact"), F.size("words")).otherwise(F.least(F.size("words"), F.lit(GRAM_WORDS)))
    )
    sizes = sorted({len(p.split()) for p in phrases} | set(range(1, GRAM_WORDS + 1)))
    words, at = F.col("words"), F.col("position")
    out = templates.withColumn("n_grams", F.size("words") - F.col("k") + 1)
    out = out.withColumn("position", F.explode(F.sequence(F.lit(0), F.col("n_grams") - 1)))
    pick = lambda of: F.coalesce(*[F.when(F.col("k") == k, of(words, at, k)) for k in sizes])
    return out.select("template", "label", "exact", "k", "n_grams", "position", pick(_hash).alias("hash"), pick(_gram).alias("gram"))


def scan_licenses(docs: DataFrame, templates: DataFrame, min_coverage: float = 0.8) -> DataFrame:
    """Find license phrases and notices in the whole texts of ``docs`` (doc_id, text).

    Every word k-gram of every text is joined by its hash with the templates' k-grams.
    A hit votes for its diagonal, the distance between its place in the text and in
    the template; a copy of the template puts all votes on one diagonal, and words
    missing or added within it on neighbouring ones, which are merged. The words of
    each hit are compared with the template's, so a hash shared by chance has no vote.
    A notice is found where the merged votes cover ``min_coverage`` of its k-grams.

    Returns one row per row of ``docs``: doc_id, n_words, n_phrases (places where an
    exact phrase stands), first_word and last_word (their smallest and largest start,
    from 0), phrase_labels and labels (distinct, sorted arrays; the latter with the
    notices'), spans (label, first and last word and coverage of each notice) and
    score (the largest coverage, 1 where a phrase stands). A null text counts as
    empty and has no words; other columns are not read.
    """
    # templates are the caller's short list of notices, not corpus data
    known = templates.groupBy("k").agg(F.collect_set("hash").alias("hashes")).orderBy("k").collect()
    words = F.col("_words")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("_text"), words_of(F.col("text")).alias("_words")
    )

    def grams_like(k: int, hashes: list[int]) -> Column:
        """The k-grams whose hash some template has, with their own words."""
        found = F.transform(
            _grams(words, k), lambda h, i: F.when(h.isin(hashes), _gram_row(F.lit(k), i, h, _gram(words, i, k)))
        )
        return F.filter(found, lambda row: row.isNotNull())

    # every text also has one gram of length 0, so that texts without a hit stay in the result
    no_gram = F.array(_gram_row(F.lit(0), F.lit(0), F.lit(0), F.lit("")))
    grams = texts.select(
        "doc_id",
        "_text",
        F.size(words).cast("long").alias("n_words"),
        F.inline(F.concat(no_gram, *[grams_like(r.k, r.hashes) for r in known])),
    )
    whole = templates.limit(1).select(
        F.lit(-1).alias("template"), F.lit("").alias("label"), F.lit(False).alias("exact"), F.lit(0).alias("k"),
        F.lit(1).alias("n_grams"), F.lit(0).alias("position"), F.lit(0).cast("long").alias("hash"), F.lit("").alias("gram"),
    )
    hits = (
        grams.join(F.broadcast(templates.unionByName(whole)), ["k", "hash"])
        .filter("words = gram")
        .groupBy("doc_id", "_text", "n_words", "template", "label", "exact", "n_grams", "position", "at")
        .agg(F.count(F.lit(1)).alias("copies"))
    )

    # votes by diagonal; neighbouring diagonals of a template merge into one
    key = ["doc_id", "_text", "n_words", "template", "label", "exact"]
    diagonals = hits.groupBy(*key, "n_grams", (F.col("at") - F.col("position")).alias("diagonal")).agg(
        F.count(F.lit(1)).alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"), F.max("copies").alias("copies")
    )
    by_template = Window.partitionBy(*key).orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(by_template) > F.when(F.col("exact"), 0).otherwise(NEIGHBOUR_WORDS)
    spans = (
        diagonals.withColumn("span", F.sum(F.coalesce(apart.cast("int"), F.lit(0))).over(by_template))
        .groupBy(*key, "span")
        .agg(
            F.least(F.sum("votes") / F.first("n_grams"), F.lit(1.0)).alias("coverage"),
            F.min("first").cast("long").alias("first"),
            F.max("last").cast("long").alias("last"),
            F.max("copies").alias("copies"),
        )
    )
    phrase = F.col("exact")
    notice = ~phrase & (F.col("template") >= 0) & (F.col("coverage") >= min_coverage)
    found = spans.groupBy("doc_id", "_text", "n_words").agg(
        F.count_if(phrase).alias("n_phrases"),
        F.min(F.when(phrase, F.col("first"))).alias("first_word"),
        F.max(F.when(phrase, F.col("last"))).alias("last_word"),
        F.sort_array(F.collect_set(F.when(phrase, F.col("label")))).alias("phrase_labels"),
        F.sort_array(F.collect_set(F.when(phrase | notice, F.col("label")))).alias("labels"),
        F.collect_list(F.when(notice, F.struct("label", "first", "last", "coverage"))).alias("spans"),
        F.coalesce(F.max(F.when(phrase | (F.col("template") >= 0), F.col("coverage"))), F.lit(0.0)).alias("score"),
        F.max(F.when(F.col("template") < 0, F.col("copies"))).alias("copies"),
    )
    # equal rows were counted once; give each its own row again
    return found.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("_text", "copies", "_row")
