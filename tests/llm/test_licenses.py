"""Tests for license detection on synthetic documents with exact, modified, negated and missing notices."""

import re
import textwrap
from difflib import SequenceMatcher
from functools import partial

import pytest

from airledger.llm import queries
from airledger.llm.license_templates import TEMPLATES, LicenseTemplate
from airledger.llm.license_wording import STOP_WORDS, words_of
from airledger.llm.licenses import PREFILTER_PATTERN, LicenseScanner, scan_licenses
from airledger.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

MIT_GRANT = TEMPLATES[0].text

# These restrictions are synthetic test data.
RESTRICTED_MIT = MIT_GRANT.replace("without restriction", "except for military use")
RESTRICTED_ISC = TEMPLATES[1].text.replace(
    "any purpose", "any purpose except for military use"
)


@pytest.fixture(scope="module")
def confirmed():
    scanner = LicenseScanner(TEMPLATES, PREFILTER_PATTERN, tolerance=0.15)
    return lambda text: [
        license_id
        for license_id, _, is_confirmed, *_ in scanner.scan(text.encode())
        if is_confirmed
    ]


@pytest.fixture(scope="module")
def listed():
    scanner = LicenseScanner(TEMPLATES, PREFILTER_PATTERN, tolerance=0.15)
    return lambda text: [
        (name, is_confirmed, added)
        for name, _, is_confirmed, *_, added in scanner.scan(text.encode())
    ]


@pytest.mark.parametrize(
    "template", TEMPLATES, ids=lambda template: template.license_id
)
def test_detects_each_template_in_code_comment(confirmed, template):
    comment = textwrap.indent(textwrap.fill(template.text.upper(), 50), "# ")
    assert confirmed(f"{generate_text(1, 90)}\n{comment}\n{generate_text(2, 90)}") == [
        template.license_id
    ]
    assert confirmed(template.text) == [template.license_id]


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        ("Distributed under the terms of the MIT licence.", ["MIT"]),
        ("Released under the GPLv2.", ["GPL-2.0"]),
        ("Photo available under CC-BY-NC-SA 4.0", ["CC-BY-NC-SA-4.0"]),
        (
            "All rights reserved. Licensed under Apache-2.0",
            ["LicenseRef-All-Rights-Reserved", "Apache-2.0"],
        ),
        ("This is not licensed under the MIT License.", []),
        (
            "It is no longer released under the MIT License, but licensed under the ISC License.",
            ["ISC"],
        ),
        ("Licensed under the GNU General Public License, version 4.", []),
        ("Licensed under the Apache License, Version 1.1", []),
        ("At MIT she got her driving license.", []),
        ("Some rights reserved.", []),
    ],
)
def test_confirmation_depends_on_statement_wording(confirmed, text, licenses):
    assert confirmed(text) == licenses


@pytest.mark.parametrize(
    ("line", "license_id"),
    [
        ("All rights reserved.", "LicenseRef-All-Rights-Reserved"),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
        ("Released under the MIT License.", "MIT"),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
    ],
)
def test_detects_notice_in_short_text_regardless_of_compression_gain(
    confirmed, line, license_id
):
    for num_words in range(31):
        for seed in range(8):
            assert confirmed(f"{generate_text(seed, num_words)}\n{line}") == [
                license_id
            ]


def test_license_name_alone_passes_prefilter(spark):
    statements = {
        "Released under Apache-2.0": ["Apache-2.0"],
        "Distributed under MPL 2.0": ["MPL-2.0"],
        "Available under MPLv2": ["MPL-2.0"],
        "Released under _Apache2.0_": ["Apache-2.0"],
        "Released under CC\nBY 4.0": ["CC-BY-4.0"],
        "Available under a Creative\nCommons Attribution 4.0": ["CC-BY-4.0"],
        "# All rights\n# reserved": ["LicenseRef-All-Rights-Reserved"],
        "Not released under Apache-2.0": [],
        "Released under example 2.0": [],
    }
    rows = sorted(scan_licenses(documents(spark, enumerate(statements))).collect())
    assert [row.licenses for row in rows] == list(statements.values())


def test_custom_templates_supply_prefilter_keywords(spark):
    templates = [
        LicenseTemplate("School", "proprietary", "Shared within the école", "école"),
        LicenseTemplate("Club", "proprietary", "Kept for club members", ""),
    ]
    docs = documents(spark, enumerate(template.text.upper() for template in templates))
    assert [
        row.licenses for row in sorted(scan_licenses(docs, templates).collect())
    ] == [["School"], ["Club"]]


def test_detects_notice_in_padded_comment_block(confirmed):
    for template in TEMPLATES:
        comment = "\n".join(
            f"/* {line:120} */"
            for line in textwrap.wrap(template.text, 40, break_long_words=False)
        )
        assert confirmed(comment) == [template.license_id]


def test_extra_word_in_license_name_prevents_confirmation(confirmed):
    notice = next(
        template.text for template in TEMPLATES if template.license_id == "GPL-2.0"
    )
    assert confirmed(notice.replace("program", "library")) == ["GPL-2.0"]
    assert confirmed(notice.replace("GNU General", "GNU Library General")) == []


def test_detects_all_notices_in_document(confirmed):
    text = (
        f"Released under the MIT License. {generate_text(1, 5)}\n{TEMPLATES[3].text}\n"
        * 30
    )
    assert confirmed(text) == ["MIT", "BSD-3-Clause"] * 30


def test_reports_word_diff_for_modified_license(spark):
    restricted = MIT_GRANT.replace("without restriction", "except for military use")
    reworded = MIT_GRANT.replace("associated", "related")
    rows = sorted(
        scan_licenses(
            documents(spark, [(1, restricted), (2, f"é🙂 {reworded}")])
        ).collect()
    )
    differences = [
        (n.license_id, n.rank, n.missing_words, n.added_words)
        for row in rows
        for n in row.notices
    ]
    assert differences == [
        ("MIT", 1, ["without", "restriction"], ["except", "for", "military", "use"]),
        ("MIT", 1, ["associated"], ["related"]),
    ]
    assert [row.licenses for row in rows] == [[], ["MIT"]]
    (notice,) = rows[1].notices
    assert (
        f"é🙂 {reworded}"[notice.start : notice.stop] == reworded.strip("\n.")
        and notice.saved_bytes > 200
    )


def test_reports_modified_notices_alongside_other_matches(listed):
    restriction = ["except", "for", "military", "use"]
    assert listed(RESTRICTED_ISC) == [("ISC", False, restriction)]
    assert listed(MIT_GRANT + RESTRICTED_ISC) == [
        ("MIT", True, []),
        ("ISC", False, restriction),
    ]
    assert (
        listed((RESTRICTED_MIT + RESTRICTED_ISC) * 10)
        == [("MIT", False, restriction), ("ISC", False, restriction)] * 10
    )


def test_distinguishes_licenses_in_similar_statements(listed):
    negated_text = (
        "Not licensed under the MIT License. Not licensed under the ISC License."
    )
    for num_words in range(31):
        assert listed(f"{generate_text(1, num_words)} {negated_text}") == [
            ("MIT", False, []),
            ("ISC", False, []),
        ]
    assert listed("Licensed under CC0. Released under the MIT License.") == [
        ("CC0-1.0", True, []),
        ("MIT", True, []),
    ]


def test_common_template_words_do_not_cause_false_positives(listed):
    assert listed(
        "Released under the MIT License. The cat sleeps under the table."
    ) == [("MIT", True, [])]


def test_matches_full_spdx_tag_even_if_partial_match_compresses_better(listed):
    for num_words in range(31):
        for seed in range(4):
            text = f"{generate_text(seed, num_words)}\nSPDX-License-Identifier: CC-BY-NC-SA-4.0"
            assert listed(text) == [("CC-BY-NC-SA-4.0", True, [])]


ADVERTISING_CLAUSE = "3. All advertising materials mentioning use of this software must display this: made by Nobody Ltd."
BSD_4_CLAUSE = TEMPLATES[3].text.replace(
    "3. Neither", f"{ADVERTISING_CLAUSE}\n4. Neither"
)
DISCLAIMER = "IT COMES WITHOUT WARRANTY, NOT EVEN FOR A PURPOSE. NO AUTHOR SHALL BE LIABLE FOR ITS USE."


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        ("Licensed under the MIT License for non-commercial use only.", []),
        ("Licensed under the MIT License\nfor non-commercial use only.", []),
        ("For research purposes only. Licensed under the MIT License.", []),
        (f"{MIT_GRANT} Commercial use is not permitted.", []),
        (f"{MIT_GRANT}\n{DISCLAIMER}\nCommercial use is not permitted.", []),
        (f"{MIT_GRANT}\n{DISCLAIMER}\nIt was not a long day.", ["MIT"]),
        (BSD_4_CLAUSE, []),
        (TEMPLATES[4].text.partition(" You may obtain")[0], ["Apache-2.0"]),
        (
            "Licensed under the MIT License, see LICENSE.txt or https://example.org/no-use for details",
            ["MIT"],
        ),
        (
            "Licensed under a Creative Commons Attribution 4.0 International License.",
            ["CC-BY-4.0"],
        ),
        (
            "All rights reserved. No part may be copied.",
            ["LicenseRef-All-Rights-Reserved"],
        ),
        ("SPDX-License-Identifier: BSD-3-Clause-No-Nuclear-License", []),
        ("SPDX-License-Identifier: MIT AND GPL-3.0-only", ["MIT", "GPL-3.0"]),
        (
            "/* SPDX-License-Identifier: (GPL-2.0-or-later OR ISC) AND MIT */",
            ["GPL-2.0", "ISC", "MIT"],
        ),
        ("SPDX-License-Identifier: ISC AND MIT AND LicenseRef-Own", []),
        ("SPDX-License-Identifier: LicenseRef-Own AND MIT", []),
        ("Not SPDX-License-Identifier: CC-BY-NC-SA-4.0", []),
    ],
    ids=lambda value: str(value)[-30:],
)
def test_confirmation_depends_on_surrounding_context(confirmed, listed, text, licenses):
    assert confirmed(text) == licenses and listed(text)


def test_reports_restrictions_and_detects_negation_after_many_keywords(listed):
    assert listed("Licensed under the MIT License for members.") == [
        ("MIT", False, ["for", "members"])
    ]
    assert listed("Not SPDX-License-Identifier: CC-BY-NC-SA-4.0") == [
        ("CC-BY-NC-SA-4.0", False, [])
    ]
    for num_keywords in range(195, 210):
        assert listed(
            f"{'copyright ' * num_keywords} not licensed under the MIT License"
        ) == [("MIT", False, [])]


def test_compression_ranking_matches_brute_force_alignment():
    def alignment_score(template, words):
        template_words = [
            word for word in words_of(template.text) if word not in STOP_WORDS
        ]
        blocks = SequenceMatcher(
            None, template_words, words, autojunk=False
        ).get_matching_blocks()
        return 2 * sum(block.size for block in blocks) - len(template_words)

    scanner = LicenseScanner(TEMPLATES, PREFILTER_PATTERN, tolerance=0.15)
    for seed, template in enumerate(TEMPLATES):
        text = f"{generate_text(seed, seed % 40)}\n{template.text.replace('Licensed', 'Released')}\n{generate_text(-seed, 20)}"
        closest = max(TEMPLATES, key=partial(alignment_score, words=words_of(text)))
        assert [
            (notice.license_id, notice.rank) for notice in scanner.scan(text.encode())
        ] == [(closest.license_id, 1)]


def test_prefers_higher_ranked_template_when_both_match():
    class ReverseRankScanner(LicenseScanner):
        def rank(self, words, position):
            return super().rank(words, position)[::-1]

    short = LicenseTemplate("Short", "proprietary", "Shared on house terms", "house")
    templates = [
        short,
        LicenseTemplate(
            "Long", "proprietary", f"{short.text} among club members", "house club"
        ),
    ]
    for scanner_cls, expected_id in (
        (LicenseScanner, "Long"),
        (ReverseRankScanner, "Short"),
    ):
        assert scanner_cls(templates, "house", 0.15).scan(templates[1].text.encode())[
            0
        ][:3] == (expected_id, "proprietary", True)


def test_sample_corpus_licenses_match_regex_search(spark, sample_dir):
    patterns = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "the MIT License",
    }
    docs = DOCUMENTS.read_from(spark, sample_dir).collect()
    expected = {
        doc.doc_id: [
            name for name, pattern in patterns.items() if re.search(pattern, doc.text)
        ]
        for doc in docs
    }
    assert any(expected.values())
    assert (
        dict(
            queries.license_notices(spark, sample_dir)
            .select("doc_id", "licenses")
            .collect()
        )
        == expected
    )


def test_handles_edge_case_rows_with_custom_templates(spark):
    template = LicenseTemplate(
        "House-1.0",
        "proprietary",
        "Shared on the house terms for members",
        "house members",
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, template.text),
        (None, template.text),
        (9, f"{generate_text(1, 200_000)} {template.text}"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result_df = scan_licenses(
        docs, [template, template._replace(license_id="Twin")], cues="house terms"
    ).drop("notices")
    expected = [
        (doc_id, ["House-1.0"] if doc_id in (None, 9) else []) for doc_id, _ in rows
    ]
    assert sort_rows(result_df.collect()) == sort_rows(expected)
    assert scan_licenses(docs.limit(0)).count() == 0
