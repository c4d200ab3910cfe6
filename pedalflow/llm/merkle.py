"""Fingerprint documents with a Merkle tree (Merkle, 1987), using only built-in Spark functions.

The root hashes the sections, each section hashes its paragraphs, and each paragraph hashes its sentences.
Root hashes match if and only if the texts do. Otherwise, the differing branches lead to the edited paragraphs.

A paragraph is one line. A section ends at a blank line, or after a paragraph whose hash is below a threshold.
Because boundaries are content-defined, inserting a paragraph changes only the section that contains it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm.columns import let, text_or_empty

SENTENCE_BOUNDARY_PATTERN = r"(?<=[.!?] )(?!\z)"
# One in eight hex digests sorts below this threshold, so sections average eight paragraphs.
SECTION_END = "2"


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add each text's Merkle ``tree`` and its root hash as ``fingerprint``, overwriting those columns if present.

    Rows are processed independently, so duplicate rows and nulls in other columns pass through. Null text is
    treated as empty, texts are never truncated, and empty input produces empty output.
    """
    return docs.withColumn("tree", build_merkle_tree(text_or_empty())).withColumn(
        "fingerprint", F.col("tree.hash")
    )


def build_merkle_tree(text: Column) -> Column:
    """Build a struct of the root ``hash`` and the ``sections``, each with its ``hash`` and ``paragraphs``.

    Each paragraph has a ``hash``, a zero-based ``number``, ``n_chars`` and the hashes of its ``sentences``.
    """
    paragraphs = F.transform(F.split(text, "\n"), _build_paragraph_node)
    return _build_parent_node("root", let(paragraphs, _build_section_nodes), "sections")


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the Dice similarity of two trees' node hashes: 1 only for equal texts, 0 if no sentence is shared."""

    def dice(hashes_a: Column, hashes_b: Column) -> Column:
        return (
            2
            * F.size(F.array_intersect(hashes_a, hashes_b))
            / (F.size(hashes_a) + F.size(hashes_b))
        )

    return let(
        _node_hashes(left),
        lambda hashes_a: let(
            _node_hashes(right), lambda hashes_b: dice(hashes_a, hashes_b)
        ),
    )


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the paragraphs removed or added between two fingerprinted versions of a corpus.

    The output columns are ``doc_id``, ``change`` ('removed' or 'added'), and the ``section``, ``paragraph`` and
    ``n_chars`` from the version containing the paragraph. Only documents and sections whose hashes differ are
    expanded. Paragraphs that only moved are not reported. A document present in just one version is reported
    as entirely removed or added. Rows with a null id are dropped, and ids are deduplicated by keeping the
    smallest root hash.
    """

    def deduplicate_trees(docs: DataFrame, change_type: str) -> DataFrame:
        return (
            docs.filter("doc_id IS NOT NULL")
            .groupBy("doc_id")
            .agg(F.min("tree").alias(change_type))
        )

    pairs = deduplicate_trees(before, "removed").join(
        deduplicate_trees(after, "added"), "doc_id", "full"
    )
    trees = pairs.filter("removed.hash IS DISTINCT FROM added.hash").unpivot(
        "doc_id", None, "change", "tree"
    )
    sections = trees.select(
        "doc_id", "change", F.posexplode("tree.sections").alias("section", "node")
    )
    paragraphs = _find_unmatched_nodes(sections, "section").withColumn(
        "node", F.explode("node.paragraphs")
    )
    edited_paragraphs = _find_unmatched_nodes(paragraphs, "node.number")
    paragraph_number = F.col("node.number").alias("paragraph")
    return edited_paragraphs.select(
        "doc_id", "change", "section", paragraph_number, "node.n_chars"
    )


def _find_unmatched_nodes(nodes: DataFrame, order_col: str) -> DataFrame:
    """Match nodes one-to-one by hash across a document's two versions, in order, and return the unmatched ones."""
    hash_window = Window.partitionBy("doc_id", "hash")
    version_window = Window.partitionBy("doc_id", "hash", "change")
    other_version_count = F.count("*").over(hash_window) - F.count("*").over(
        version_window
    )
    is_unmatched = (
        F.row_number().over(version_window.orderBy(order_col)) > other_version_count
    )
    flagged_nodes = nodes.withColumn("hash", F.col("node.hash")).withColumn(
        "is_left", is_unmatched
    )
    return flagged_nodes.filter("is_left").select(*nodes.columns)


def _digest(level: str, content: Column) -> Column:
    """Hash ``content`` with SHA-256, prefixing the tree level so text cannot collide with a list of hashes."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _build_parent_node(level: str, children: Column, field_name: str) -> Column:
    def build_node(nodes: Column) -> Column:
        return F.struct(
            _digest(level, F.array_join(nodes["hash"], "")).alias("hash"),
            nodes.alias(field_name),
        )

    return let(children, build_node)


def _build_paragraph_node(line: Column, number: Column) -> Column:
    def build_node(sentence_hashes: Column) -> Column:
        return F.struct(
            _digest("paragraph", F.array_join(sentence_hashes, "")).alias("hash"),
            number.alias("number"),
            F.length(line).alias("n_chars"),
            sentence_hashes.alias("sentences"),
        )

    return let(
        F.transform(
            F.split(line, SENTENCE_BOUNDARY_PATTERN), lambda s: _digest("sentence", s)
        ),
        build_node,
    )


def _build_section_nodes(paragraphs: Column) -> Column:
    def is_section_end(paragraph: Column) -> Column:
        is_last_paragraph = paragraph["number"] == F.size(paragraphs) - 1
        return (
            is_last_paragraph
            | (paragraph["n_chars"] == 0)
            | (paragraph["hash"] < SECTION_END)
        )

    def split_into_sections(end_indices: Column) -> Column:
        def build_section(end: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(end_indices, index - 1), F.lit(-1))
            return _build_parent_node(
                "section",
                F.slice(paragraphs, prev_end + 2, end - prev_end),
                "paragraphs",
            )

        return F.transform(end_indices, build_section)

    return let(F.filter(paragraphs, is_section_end)["number"], split_into_sections)


def _node_hashes(tree: Column) -> Column:
    sections = tree["sections"]
    paragraphs = F.flatten(sections["paragraphs"])
    hashes_by_level = (
        F.array(tree["hash"]),
        sections["hash"],
        paragraphs["hash"],
        F.flatten(paragraphs["sentences"]),
    )
    return F.array_distinct(F.concat(*hashes_by_level))
