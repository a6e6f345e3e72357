"""Tests for license detection on notices and near misses. All copyright holders are fictional."""

from collections import Counter

import pytest

from closebell.llm.license_rules import LicenseRule
from closebell.llm.licenses import scan_licenses
from tests.llm.samples import (
    count_rows_by,
    make_documents_df,
    make_edge_case_documents,
    random_text,
    has_python_or_rdd_step,
)

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, subject to the following conditions:
"""
MIT_NOTICE = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.\n'
BSD = """Copyright (c) 2020 Example Inc. All rights reserved.
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice.
"""
NO_ENDORSEMENT_CLAUSE = "3. Neither the name of Example Inc. nor its staff may be used to endorse or promote products.\n"
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
"""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at the usual place.
"""
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    (
        "a | b |\nLICENCED  under the Apache Licence, Version 2.0\nc | d",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("Hello. Licensed under CC BY-NC 4.0. Goodbye.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Text is available under a Creative Commons Attribution-ShareAlike 4.0 License",
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    ("// SPDX-License-Identifier: LGPL-2.1-or-later\nint x;", ["LGPL-2.1"], "copyleft"),
    (
        "All rights reserved.\nReleased under the MIT License.",
        [ALL_RIGHTS_RESERVED, "MIT"],
        "proprietary",
    ),
    (
        "".join(
            f" * {line}\r\n"
            for line in (MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER).splitlines()
        ),
        ["MIT"],
        "permissive",
    ),
    (
        (MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER).replace("\n", " "),
        ["MIT"],
        "permissive",
    ),
    (MIT_GRANT + WARRANTY_DISCLAIMER, ["MIT-0"], "permissive"),
    (MIT_NOTICE + MIT_GRANT, [], None),
    (MIT_GRANT + "One. Two. Three. Four. " + MIT_NOTICE, [], None),
    (BSD, ["BSD-2-Clause"], "permissive"),
    (BSD + NO_ENDORSEMENT_CLAUSE, ["BSD-3-Clause"], "permissive"),
    (GPL + APACHE, ["Apache-2.0", "GPL-3.0"], "copyleft"),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("This is not released under the MIT License.", [], None),
    (
        "They argued about the MIT License, with all rights reserved for later.",
        [],
        None,
    ),
    (
        f"{random_text(1, 50_000)}\nReleased under the MIT License.",
        ["MIT"],
        "permissive",
    ),
]


@pytest.fixture(scope="module")
def findings(spark):
    scanned_df = scan_licenses(
        make_documents_df(spark, enumerate(text for text, _, _ in CASES))
    )
    assert not has_python_or_rdd_step(scanned_df)
    return {row.doc_id: row for row in scanned_df.collect()}


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licenses_and_category(findings, number):
    assert (findings[number].licenses, findings[number].category) == CASES[number][1:]


def test_supports_custom_sentence_patterns_and_rules(spark):
    sentence_patterns = {"a": "share it", "b": r"pay \d+ coins"}
    rules = [LicenseRule("House", "restricted", ("a", "b"))]
    docs_df = make_documents_df(
        spark, [(1, "Share it! Pay 5 coins."), (2, "Pay 5 coins. Share it!")]
    )
    assert count_rows_by(
        scan_licenses(docs_df, sentence_patterns, rules), "licenses", "sentence_ids"
    ) == {
        (("House",), ("a", "b")): 1,
        ((), ("b", "a")): 1,
    }
    with pytest.raises(ValueError):
        scan_licenses(docs_df, {"a": "share it"}, rules)


def test_handles_edge_case_rows_and_empty_input(spark):
    row_counts = count_rows_by(
        scan_licenses(make_documents_df(spark, make_edge_case_documents())),
        "doc_id",
        "licenses",
        "category",
    )
    assert row_counts == Counter(
        (doc_id, (), None) for doc_id, _ in make_edge_case_documents()
    )
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
