import re
import textwrap
from collections import Counter

from depositcast.llm.licence_scan import FULL_TEXT_LINE, read_catalogue, scan_licences
from depositcast.llm.licence_texts import ALL_RIGHTS_RESERVED_ID, LICENCE_TEXTS
from tests.comparing import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    get_executed_plan,
    generate_text,
)

# The copyright holders and modified licence texts below are fictional test data.
MIT = LICENCE_TEXTS["MIT"]
BSD = LICENCE_TEXTS["BSD-3-Clause"]


def rewrap_text(text: str, width: int) -> str:
    return "\r\n\r\n".join(
        textwrap.fill(paragraph, width) for paragraph in text.split("\n\n")
    )


def test_matches_licence_variants_but_not_modified_terms(spark):
    variants = {
        f"The MIT License (MIT)\n\nCopyright (c) 2020 Nobody\n\n{MIT}": "MIT",
        f"© Nobody\nCopyright The Nobody Authors\n(c) 1999 No One\n{MIT.upper()}": "MIT",
        textwrap.indent(
            MIT.replace("sublicense", "sub-licence").replace('"', "”"), " * "
        ): "MIT",
        MIT.replace("software and associated", "software & associated"): "MIT",
        "Copyright 2001 Nobody\nAll rights reserved.\n"
        + re.sub(r"\d\.", "*", BSD): "BSD-3-Clause",
        LICENCE_TEXTS["Apache-2.0"].replace("http:", "https:"): "Apache-2.0",
        MIT.replace("free of charge", "for a fee"): None,
        f"{MIT}\nThe Software shall be used on Tuesdays only.": None,
        MIT[:-40]: None,
    }
    for licence, licence_text in LICENCE_TEXTS.items():
        owner_variant = licence_text.replace("HOLDER", "OWNER")
        variants |= {
            rewrap_text(owner_variant, width): licence for width in range(45, 90, 2)
        }
    matches_df = scan_licences(make_documents_df(spark, enumerate(variants))).where(
        f"line = {FULL_TEXT_LINE}"
    )
    assert sorted_rows(matches_df, "doc_id", "licence") == list(
        enumerate(variants.values())
    )


def test_detects_notices_by_line_and_reports_every_row_without_shuffle(spark):
    long_text = generate_text(1, 20_000)
    rows = [
        (
            1,
            "Copyright 2020 Nobody\n// SPDX-License-Identifier: MPL-2.0\nALL RIGHTS RESERVED",
        ),
        (2, f"{long_text}\nReleased under the MIT licence."),
        (3, "It is not released under the MIT License."),
        *EDGE_CASE_DOCUMENTS,
    ]
    scanned_df = scan_licences(make_documents_df(spark, rows))
    assert not re.search(
        "Python|Pandas|Arrow|Exchange hash", get_executed_plan(scanned_df)
    )
    notices = [
        (1, 2, "MPL-2.0"),
        (1, 3, ALL_RIGHTS_RESERVED_ID),
        (2, long_text.count("\n") + 2, "MIT"),
    ]
    expected = [(doc_id, FULL_TEXT_LINE, None) for doc_id, _ in rows] + notices
    assert Counter(sorted_rows(scanned_df, "doc_id", "line", "licence")) == Counter(
        expected
    )


def test_reads_catalogue_from_text_files(spark, tmp_path):
    files = {
        "Tea-1.0": "Use it freely,\nand brew tea.",
        "Twin": "use it freely and brew tea",
    }
    for name, text in {**files, "Blank": "..."}.items():
        (tmp_path / f"{name}.txt").write_text(text)
    docs_df = make_documents_df(
        spark, [(1, "USE IT\nFREELY & BREW TEA"), (2, "..."), (3, MIT)]
    )
    matches_df = scan_licences(docs_df, read_catalogue(spark, str(tmp_path)))
    assert sorted_rows(matches_df, "doc_id", "licence") == [
        (1, "Tea-1.0"),
        (2, None),
        (3, None),
    ]
