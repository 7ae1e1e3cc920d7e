import random
import re
from collections import Counter, defaultdict
from itertools import product

from rollbook.llm import queries
from rollbook.llm.quality import METRIC_COLUMNS, QualityThresholds, apply_quality_rules
from rollbook.runtime import create_small_df
from tests.llm.corpora import (
    generate_edge_case_corpus,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, data_folder, get_physical_plan, iter_plan_nodes

RESULT_COLUMNS = (
    "doc_id",
    *METRIC_COLUMNS,
    "base_failed",
    "kept",
    "n_removed_lines",
    "clean_text",
)


def run_quality_rules(spark, rows, thresholds=QualityThresholds()):
    docs = create_small_df(spark, rows, "doc_id bigint, text string, source string")
    return apply_quality_rules(with_clashing_columns(docs), thresholds)


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text)


def compute_measures(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_indices = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def brute_force(rows):
    def normalise_line(line):
        return " ".join(split_words(re.sub("[0-9]+", "0", line.lower())))

    rows = [(doc_id, text or "", host) for doc_id, text, host in rows]
    distinct_texts = defaultdict(set)
    for _, text, host in rows:
        for line in filter(None, map(normalise_line, text.split("\n"))):
            distinct_texts[host].add(text)
            distinct_texts[host, line].add(text)
    for doc_id, text, host in rows:
        lines = text.split("\n")
        max_doc_frequency = max(3, len(distinct_texts[host]) / 100)
        clean_lines = [
            line
            for line in lines
            if len(distinct_texts[host, normalise_line(line)]) <= max_doc_frequency
        ]
        metrics = compute_measures(text)
        base_failed = metrics[0] < 50 or 2 * metrics[4] > metrics[0]
        mostly_boilerplate = 2 * (
            len("".join(lines)) - len("".join(clean_lines))
        ) > len(text)
        result = (
            base_failed,
            not base_failed and not mostly_boilerplate,
            len(lines) - len(clean_lines),
        )
        yield doc_id, *metrics, *result, "\n".join(clean_lines)


def test_matches_brute_force_on_edge_cases(spark, like_a_cluster):
    rows = [
        (doc_id, text and text.replace(". ", ".\n"), [None, "a"][index % 2])
        for index, (doc_id, text) in enumerate(generate_edge_case_corpus())
    ]
    rows += [
        *rows[:9],
        (1, "a #*$%&|<>\n\n \na\r\na\na\n \n", "a"),
        (2, "x y z x y z w x y", "b"),
    ]
    expected = list(brute_force(rows))
    assert {row[6:8] for row in expected} == {
        (True, False),
        (False, False),
        (False, True),
    }
    assert_rows(run_quality_rules(spark, rows).select(*RESULT_COLUMNS), expected)


def test_report_matches_brute_force_without_python_udfs_or_text_shuffle(spark):
    data_dir = data_folder("sf0.01")
    rows = (
        queries.documents(spark, data_dir).select("doc_id", "text", "source").collect()
    )
    report = queries.quality_verdicts(spark, data_dir)
    assert_rows(report, [row[:-1] for row in brute_force(rows)])
    assert not re.search(
        "Python|Pandas|Arrow|hashpartitioning", get_physical_plan(report)
    )


def test_report_does_not_shuffle_text_when_broadcast_is_disabled(
    spark, like_a_cluster, tmp_path
):
    rng = random.Random(0)
    rows = [
        (n, f"Menu\n{generate_text(rng, 60)}\nPage {n}\nMenu", "shop") for n in range(6)
    ] * 2
    docs = create_small_df(spark, rows, "doc_id bigint, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    report = queries.quality_verdicts(spark, str(tmp_path))
    shuffles = [
        node for node in iter_plan_nodes(report) if node.nodeName() == "Exchange"
    ]
    assert shuffles and not any(
        "string" in node.schema().catalogString() for node in shuffles
    )
    assert_rows(report, [row[:-1] for row in brute_force(rows)])


def test_boilerplate_detection_is_per_host_and_ignores_duplicate_documents(spark):
    rng = random.Random(0)
    bodies = [generate_text(rng, 60) for _ in range(5)]
    footer = generate_text(rng, 30)
    rows = [(n, f"{bodies[n]}\n{footer}  PAGE {n}", "shop") for n in range(3)]
    rows += [(3, f"{generate_text(rng, 20)}\n{footer} page 31", "shop")]
    rows += [(4, f"{bodies[3]}\n{footer} page 1", "blog")]
    rows += [(n, bodies[4], "blog") for n in range(5, 12)]
    result = run_quality_rules(spark, rows).select("doc_id", "kept", "n_removed_lines")
    expected = [(n, n != 3, int(n < 4)) for n in range(12)]
    assert_rows(result, expected)
    assert (
        run_quality_rules(spark, rows, QualityThresholds(line_percent=100))
        .where("NOT kept")
        .isEmpty()
    )


def test_zero_line_percent_removes_rare_footer_from_large_host(spark, like_a_cluster):
    bodies = list(map("".join, product("abcdefghij", repeat=3)))
    rows = [
        (n, body + "\nBack to top" * (n < 5), "hot") for n, body in enumerate(bodies)
    ]
    rows += [(1000, rows[0][1], "other")]
    assert run_quality_rules(spark, rows).where("n_removed_lines > 0").isEmpty()
    assert_rows(
        run_quality_rules(spark, rows, QualityThresholds(line_percent=0)).select(
            "doc_id", "clean_text"
        ),
        [*enumerate(bodies), (1000, rows[0][1])],
    )


def test_rejects_long_boilerplate_documents(spark):
    boilerplate = "\n".join(map("".join, product("abcdefghij", repeat=4)))
    result = run_quality_rules(
        spark, [(n, f"{boilerplate}\n{'z' * n}", "a") for n in range(1, 5)]
    )
    assert_rows(
        result.select("n_removed_lines", "clean_text", "kept"),
        [(10_000, "z" * n, False) for n in range(1, 5)],
    )


def test_handles_empty_input(spark):
    assert_rows(run_quality_rules(spark, []), [])
