import random
import re
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reachbook.llm.corpus import read_corpus
from reachbook.llm.license_markup import TemplateAutomaton, split_words
from reachbook.llm.licenses import (
    LICENSE_MENTIONS_SQL,
    run_license_scan,
    scan_licenses,
    get_default_templates,
)
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    random_text,
    run_duckdb_query,
    write_data_dir,
    with_conflicting_columns,
)

# The ISC license as a source file header, with a fictitious copyright holder.
ISC_LICENSE = """/* Copyright (c) 2019 Orla Vex <orla@example.org>
 * Permission to use, copy, modify, and/or distribute this software for any purpose with or without
 * fee is hereby granted, provided that the above copyright notice and this permission notice appear
 * in all copies. The software is provided "as is" and Vex Ltd disclaims all warranties with regard
 * to this software including all implied warranties of merchantability and fitness. In no event
 * shall Vex Ltd be liable for any special, direct, indirect, or consequential damages or any
 * damages whatsoever resulting from loss of use, data or profits, whether in an action of contract,
 * negligence or other tortious action, arising out of or in connection with the use or performance
 * of this software. */"""


def concat_parts(parts):
    return " ".join(markup for markup, _ in parts), "".join(
        pattern for _, pattern in parts
    )


def make_optional_part(parts):
    markup, pattern = concat_parts(parts)
    return f"<<beginOptional>>{markup}<<endOptional>>", f"(?:{pattern})?"


# Markup fragments built from one-letter words, each paired with its equivalent regex.
TEMPLATE_PARTS = st.recursive(
    st.sampled_from(
        [
            ("a", "a"),
            ("B,", "b"),
            ('<<var;match=".{1,2}">>', ".{1,2}"),
            ('<<var;match="|a c|b">>', "(?:|ac|b)"),
        ]
    ),
    lambda inner: st.lists(inner, min_size=1, max_size=3).map(make_optional_part),
    max_leaves=5,
)


@given(
    st.lists(TEMPLATE_PARTS, max_size=3),
    st.lists(TEMPLATE_PARTS, max_size=3),
    st.text("abc", max_size=12),
)
def test_automaton_matches_equivalent_regex(prefix_parts, suffix_parts, letters):
    markup, pattern = concat_parts([*prefix_parts, ("c", "c"), *suffix_parts])
    longest_matches = {}
    for end in range(len(letters) + 1):
        if starts := [n for n in range(end) if re.fullmatch(pattern, letters[n:end])]:
            longest_matches[starts[0]] = end
    assert (
        dict(TemplateAutomaton(markup).find(split_words(" ".join(letters).encode())))
        == longest_matches
    )


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<beginOptional>>b",
        "a b<<endOptional>>",
        "a <<what>>",
        'a <<var;match="[0-9]+">>',
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError, match="markup|region"):
        TemplateAutomaton(markup)


def test_mandatory_wording_must_match_exactly(spark, frame, tmp_path):
    cases = [
        (ISC_LICENSE, "isc"),
        (
            ISC_LICENSE[ISC_LICENSE.index("Permission") :]
            .upper()
            .replace("AND/OR", "and"),
            "isc",
        ),
        (ISC_LICENSE.replace("with or without", "without"), ""),
        (ISC_LICENSE.replace("hereby granted", "hereby not granted"), ""),
        (ISC_LICENSE[:-20], ""),
        (f"{random_text(random.Random(1), 300_000)} {ISC_LICENSE}", "isc"),
        ("Licensed under the Apache License, Version 2.0.", "apache,apache-2.0"),
        ("We compared the Apache License with the MIT license.", "apache,mit"),
        (
            "under the terms of the GNU Lesser General Public License v2.1",
            "gpl,lgpl-2.1",
        ),
        (
            "Shared under a Creative Commons Attribution-ShareAlike 3.0 license",
            "cc-by-sa-3.0",
        ),
        (
            "Licensed under CC BY-NC 4.0. All rights reserved.",
            "all-rights-reserved,cc-by-nc-4.0",
        ),
        ("// SPDX-License-Identifier: BSD-3-Clause", "bsd-3-clause"),
    ]
    docs_df = frame(DOCS_SCHEMA, [(n, text) for n, (text, _) in enumerate(cases)])
    actual = sorted(
        collect_sorted_rows(
            run_license_scan(spark, write_data_dir(tmp_path, documents=docs_df)),
            "doc_id",
            "labels",
            "score",
        )
    )
    assert [labels for _, labels, _ in actual] == [labels for _, labels in cases]
    assert actual[0][2] == 1 and all(
        (score > 0) == bool(labels) for _, labels, score in actual
    )


def find_template_matches(text):
    words = split_words(text.encode())
    automata = [
        (label, TemplateAutomaton(template))
        for label, template in get_default_templates()
    ]
    return [
        (label, *span)
        for label, automaton in automata
        for span in automaton.find(words)
    ]


@pytest.mark.parametrize("n_words", [13, 500])
def test_matches_holder_names_of_any_length(n_words):
    holder_name = random_text(random.Random(3), n_words)
    assert [
        match[0]
        for match in find_template_matches(ISC_LICENSE.replace("Vex Ltd", holder_name))
    ] == ["isc"]
    bsd_template = dict(reversed(get_default_templates()))["bsd-3-clause"]
    filled_template = re.sub(
        '<<var;name="(organization|provider|holder)".*?>>', holder_name, bsd_template
    )
    assert [
        match[0]
        for match in find_template_matches(re.sub("<<.*?>>", " ", filled_template))
    ] == ["bsd-3-clause"]


def test_holder_name_does_not_span_two_licenses():
    full_text = ISC_LICENSE[ISC_LICENSE.index("Permission") :]
    truncated_text = full_text[: full_text.index("be liable")]
    assert [
        match[:2] for match in find_template_matches(truncated_text + full_text)
    ] == [("isc", len(split_words(truncated_text.encode())))]


def test_match_covers_full_license_text():
    text = Path(__file__).with_name("lgpl-3.0.txt").read_text(encoding="utf-8")
    assert find_template_matches(text) == [
        ("lgpl-3.0", 0, len(split_words(text.encode())))
    ]
    assert (
        find_template_matches(text.replace("You may convey", "You may not convey"))
        == []
    )


def test_default_templates_match_only_their_own_license():
    def fill_variable(match):
        return "someone" if match[1].startswith(".") else match[1].split("|")[0]

    automata = [
        (label, TemplateAutomaton(template))
        for label, template in get_default_templates()
    ]
    for label, template in get_default_templates():
        filled_template = re.sub(
            r'<<var;[^>]*match="([^"]*)">>', fill_variable, template
        )
        words = split_words(re.sub("<<.*?>>", " ", filled_template).encode())
        assert {
            matched_label
            for matched_label, automaton in automata
            if automaton.find(words)
        } == {label}


def test_mentions_match_reference_sql(spark, frame, tmp_path, small_dir):
    rng = random.Random(2)
    parts = ["MIT", "apache", "general public", "License", "license,", "é", "licenses"]
    rows = [
        (n, "-\n".join(rng.choices(parts, k=12))) for n in range(300, 500)
    ] + EDGE_CASE_ROWS
    docs_df = frame(DOCS_SCHEMA, rows).union(
        read_corpus(spark, small_dir).select("doc_id", "text")
    )
    result_df = run_license_scan(
        spark,
        write_data_dir(
            tmp_path, documents=with_conflicting_columns(docs_df, "base labels")
        ),
    )
    assert_rows(
        result_df.drop("labels", "score"),
        run_duckdb_query(LICENSE_MENTIONS_SQL, documents=docs_df),
    )


def test_handles_custom_templates_conflicting_columns_and_empty_table(frame):
    docs_df = with_conflicting_columns(
        frame(DOCS_SCHEMA, [(1, "for Vex Works use only, it says")]),
        "score n_words licenses",
    )
    (row,) = scan_licenses(
        docs_df, [("closed", 'for <<var;match=".+">> use only')]
    ).collect()
    assert (row.licenses, row.n_words, row.score) == (
        [("closed", 0, 5, True)],
        7,
        5 / 7,
    )
    assert scan_licenses(frame(DOCS_SCHEMA, [])).collect() == []
