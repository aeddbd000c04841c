"""URL rules, vector search and licence scans against brute force, on small made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from vidlake.llm.licenses import scan_licenses
from vidlake.llm.url_filter import filter_urls
from vidlake.llm.vector_search import highest_by_annuli, nearest_by_tree, whole_products


def test_longest_fitting_rule_decides(spark):
    rules = spark.createDataFrame([("org/", "allow"), ("b.org/en/1", "block"), (None, "block")], "rule string, verdict string")
    cases = {
        "http://A.B.org/en/12?x": ("b.org/en/1", "block"),
        "http://b.org/en/2": ("org/", "allow"),
        "http://xb.org/en/1": ("org/", "allow"),
        "http://c.com/b.org/en/1": (None, "none"),
        "http://b.org": (None, "none"),
        "b.org/en/1": (None, "none"),
        None: (None, "none"),
        "": (None, "none"),
    }
    pages = spark.createDataFrame([(u, "x") for u in [*cases, None]], "url string, rule string")
    found = {r["url"]: (r["rule"], r["verdict"]) for r in filter_urls(pages, rules, default="none").collect()}
    assert found == cases


def test_both_searches_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = np.round(rng.normal(size=(700, 8)), 1)
    vectors[600:] = vectors[5]  # a large group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist()), (900, None), (901, [None] * 8), (902, [float("nan")] * 8), (None, vectors[1].tolist())]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for search, values in ((nearest_by_tree, vectors), (highest_by_annuli, np.floor(1024 * vectors))):
        found = search(frame, F.col("vec_id") % 50 == 0, 9).toPandas()
        for q in range(0, 700, 50):
            scores = (values * values[q]).sum(axis=1)
            order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:9]
            mine = found[found["query_id"] == q].sort_values("rank")
            assert list(mine["vec_id"]) == order and np.allclose(mine["score"], scores[order])
    assert nearest_by_tree(frame.where("false"), F.col("vec_id") % 50 == 0, 9).count() == 0


def test_files_inherit_the_nearest_directory_licence(spark):
    rows = [
        ("a/LICENSE", "Licensed under the MIT License."),
        ("a/b/x.txt", "words only"),
        ("a/b/d/COPYING.md", "<p>Licensed under CC BY-NC 4.0.</p>"),
        ("a/b/d/e/y", ""),
        ("z", None),
        (None, "Licensed under the MIT License."),
    ]
    found = {r["path"]: (r["license"], r["licensed_by"]) for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "a/LICENSE"),
        "a/b/x.txt": ("MIT", "a/"),
        "a/b/d/COPYING.md": ("CC-BY-NC-4.0", "a/b/d/COPYING.md"),
        "a/b/d/e/y": ("CC-BY-NC-4.0", "a/b/d/"),
        "z": (None, None),
        None: (None, None),
    }


def test_standard_headers_and_licence_files_are_recognised(spark):
    apache = """/*
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 */"""
    gpl = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
#"""
    bsd = """Copyright (c) 2020, The Authors. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
"""
    third = """
3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.
"""
    texts = {
        "Apache-2.0": apache,
        "GPL-2.0": gpl,
        "AGPL-3.0": "                    GNU AFFERO GENERAL PUBLIC LICENSE\n                       Version 3, 19 November 2007\n\n Copyright",
        "BSD-2-Clause": bsd,
        "BSD-3-Clause": bsd + third,
    }
    rows = [(f"{name}/x", text) for name, text in texts.items()] + [(f"words/{i}", "int main() { return 0; }") for i in range(20)]
    found = {r["path"]: r["license"] for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {name: found[f"{name}/x"] for name in texts} == {name: name for name in texts}


def test_rows_of_one_path_are_judged_by_their_own_text(spark):
    rows = [(1, "a/p", "Licensed under the MIT License."), (2, "a/p", "Licensed under CC BY 4.0."), (3, "a/p", "words"), (4, "", "All rights reserved."), (5, "", "words")]
    found = scan_licenses(spark.createDataFrame(rows, "page_id long, path string, text string")).collect()
    assert {r["page_id"]: r["license"] for r in found} == {1: "MIT", 2: "CC-BY-4.0", 3: None, 4: "all-rights-reserved", 5: None}


def test_products_of_large_whole_numbers_are_exact(spark):
    random = np.random.default_rng(5)
    # Nearly parallel, so that products beyond 2**53 differ in their last digits only.
    vectors = [(i, [float(x) for x in 1_000_000 + random.integers(0, 3, 4) / 1024]) for i in range(300)]
    whole = {i: [int(x * 1024) for x in v] for i, v in vectors}
    expected = set()
    for q in range(0, 300, 50):
        scores = sorted((-sum(x * y for x, y in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)}
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    assert {tuple(r) for r in highest_by_annuli(frame, F.col("vec_id") % 50 == 0, 10).collect()} == expected
    assert whole_products(np.array([[2.0**40, 1.0]]), np.array([[2.0**40, 1.0]])).tolist() == [2**63 - 1]
