"""Test the CLI for the corpus operators."""

from pedalflow.llm.__main__ import main
from tests.comparison import to_sorted_pandas


def test_saved_license_scan_flags_exactly_the_documents_with_notices(
    small_archive, sample_docs, folder
):
    main(["license_scan", f"--data={small_archive}", f"--save={folder.path}"])
    has_notice = sample_docs.text.str.contains("licensed? |License|rights reserved")
    assert has_notice.any()
    assert list(to_sorted_pandas(folder.read(), "doc_id").n_licenses > 0) == list(
        has_notice
    )
