"""Find licence notices by letting matching word triples vote for diagonals.

Every run of three words of a document is joined to the same run in the
notice templates.  A match votes for the offset between the two places; a
notice that stands in the text in full has all its votes on one offset.
Words added or left out move the rest to a neighbouring offset, so close
offsets are merged before the share of a notice that was found is verified.

Only DataFrame functions are used.  A missing text counts as empty.  Rows
that repeat a doc_id count as one document; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnforge.llm.texts import read_table

# Phrases that name a licence wherever their words stand in a row.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
# Wording of common licence notices; a text that holds most of one gets its label.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
            "the free software foundation"),
    ("gpl", "licensed under the gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
            "granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("cc-by", "this work is licensed under a creative commons attribution"),
    ("cc0", "to the extent possible under law the author has dedicated all copyright and related rights to this software "
            "to the public domain"),
)
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NEAR_OFFSETS = 3
LEAST_SHARE = 0.7


def template_rows(spark: SparkSession) -> DataFrame:
    """One row per word triple of every template; the number of rows is fixed by the lists above."""
    rows = []
    for number, (label, words) in enumerate(PHRASES + NOTICES):
        split = words.split()
        rows += [(number, label, number < len(PHRASES), len(split) - 2, k, 1 << k, *split[k : k + 3]) for k in range(len(split) - 2)]
    made = spark.createDataFrame(rows, "template int, label string, exact boolean, size int, place int, bit bigint, t1 string, t2 string, t3 string")
    return made.withColumn("t_hash", F.xxhash64("t1", "t2", "t3"))


def votes(docs: DataFrame) -> DataFrame:
    """Places voted for per document, template and offset, plus a row without template for every document.

    ``places`` has a bit for each template triple found, so repeated rows of
    a document vote once.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.regexp_extract_all(F.translate(F.coalesce("text", F.lit("")), upper, upper.lower()), F.lit(WORD), F.lit(0))
    split = docs.select("doc_id", words.alias("words"))
    n = F.size("words")
    shifted = [F.slice("words", k, F.greatest(n - 2, F.lit(0))).alias(f"w{k}") for k in (1, 2, 3)]
    triples = split.select("doc_id", n.alias("n_words"), F.posexplode_outer(F.arrays_zip(*shifted)).alias("at", "w"))
    keyed = triples.select("doc_id", "n_words", "at", "w.*").withColumn("hash", F.xxhash64("w1", "w2", "w3"))
    same = (F.col("hash") == F.col("t_hash")) & (F.col("w1") == F.col("t1")) & (F.col("w2") == F.col("t2")) & (F.col("w3") == F.col("t3"))
    matched = keyed.join(F.broadcast(template_rows(docs.sparkSession)), same, "left")
    told = matched.filter(F.col("template").isNotNull() | (F.coalesce("at", F.lit(0)) == 0))
    return told.groupBy("doc_id", "template", "label", "exact", "size", (F.col("at") - F.col("place")).alias("offset")).agg(
        F.max("n_words").alias("n_words"), F.bit_or("bit").alias("places"))


def license_spans(voted: DataFrame) -> DataFrame:
    """Merge close offsets and verify: ``found`` says whether enough of the template stands at ``start`` (in words)."""
    by_offset = Window.partitionBy("doc_id", "template").orderBy("offset")
    apart = F.col("exact") | F.coalesce(F.col("offset") - F.lag("offset").over(by_offset) > NEAR_OFFSETS, F.lit(True))
    groups = voted.withColumn("apart", apart.cast("int")).withColumn("group", F.sum("apart").over(by_offset))
    merged = groups.groupBy("doc_id", "template", "label", "exact", "size", "group").agg(
        F.max("n_words").alias("n_words"), F.min("offset").alias("offset"), F.bit_or("places").alias("places"))
    share = F.bit_count("places") / F.col("size")
    enough = F.when(F.col("exact"), F.lit(1.0)).otherwise(F.lit(LEAST_SHARE))
    return merged.select("doc_id", "n_words", "label", "exact", F.greatest("offset", F.lit(0)).alias("start"),
                         share.alias("share"), F.coalesce(share >= enough, F.lit(False)).alias("found"))


def licensed_documents(docs: DataFrame) -> DataFrame:
    """One row per doc_id with its phrases, labels and the best share as score."""
    found = F.col("found")
    phrase = found & F.col("exact")

    def listed(condition: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")

    return license_spans(votes(docs)).groupBy("doc_id").agg(
        F.max("n_words").cast("bigint").alias("n_words"),
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).cast("bigint").alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).cast("bigint").alias("last_word"),
        listed(phrase).alias("base_labels"),
        listed(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return licensed_documents(read_table(spark, tables_dir, "documents"))
