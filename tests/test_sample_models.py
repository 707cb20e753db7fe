"""Check the schemas, rows and error bounds of the named model and approximate queries on the sample tables."""

import math
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from statistics import fmean, mode

import pytest
import regex

from brackish.catalog import discover_queries
from brackish.cli import main
from brackish.learning.annotation import ANNOTATED_POSTS
from brackish.learning.language_model import MODEL_LABELS
from brackish.plain_sql import load_plain_sql
from brackish.plans.models import TAGGED_TERMS
from brackish.session import session_settings
from brackish.social.sentiment import LABELS
from brackish.sources.store import TableStore
from tests.awkward import generate_edge_case_tables
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    connect_duckdb,
    write_tables,
)

# The models' own tests cover the small-table plans, so exercise the large-table plans here.
LARGE_SAMPLE_CONF = {**LARGE_INPUT_CONF, "spark.sql.files.maxPartitionBytes": "128k"}

DAILY_OXYGEN_SQL = """
    SELECT waterbody, station, timestamp::DATE AS day, bool_or(round(value, 2) <= if(units = 'mg/L', 3, 27)) AS alert
    FROM readings
    WHERE variable = 'Dissolved Oxygen' AND units IN ('percent saturation', 'mg/L') AND value IS NOT NULL
    GROUP BY ALL
"""
FORECAST_EXAMPLES_SQL = f"""
    SELECT waterbody, station, today.day, next.alert
    FROM ({DAILY_OXYGEN_SQL}) AS today JOIN ({DAILY_OXYGEN_SQL}) AS next USING (waterbody, station)
    WHERE next.day = today.day + 1
"""
OXYGEN_CASES_SQL = """
    SELECT waterbody, station, depth, timestamp::DATE,
        avg(value) FILTER (variable = 'Dissolved Oxygen' AND units = 'percent saturation')
    FROM readings
    WHERE COLUMNS(['waterbody', 'station', 'depth', 'timestamp', 'value']) IS NOT NULL
    GROUP BY ALL
    HAVING bool_or(variable = 'Temperature')
"""
DATED_COMMENTS_SQL = """
    SELECT id, hand_label, year(created_at) >= 2022
    FROM (FROM forum_comments QUALIFY row_no = max(row_no) OVER (PARTITION BY id))
    WHERE COLUMNS(['id', 'body', 'created_at']) IS NOT NULL
"""
TAGGED_WORDS_SQL = """
    SELECT sentence_id, generate_subscripts(words, 1), unnest(words), unnest(tags)
    FROM tagged_sentences
    WHERE fold = '{}' AND len(words) = len(tags) AND list_count(words) + list_count(tags) = 2 * len(words)
"""


@pytest.fixture(scope="module")
def results(request, spark, sample_dir):
    """Run the selected tests' queries concurrently and yield `(schema, rows)` futures keyed by query name."""

    def run_query(name: str) -> tuple[str, list]:
        with session_settings(session := spark.newSession(), LARGE_SAMPLE_CONF):
            result = discover_queries()[name](session, sample_dir)
            return ", ".join(map(" ".join, result.dtypes)), result.collect()

    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    }
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in sorted(selected)}


@pytest.fixture
def rows(results, name, columns):
    actual_schema, rows = results[name].result()
    assert actual_schema == columns
    return rows


@pytest.fixture(scope="module")
def sql(sample_dir):
    with connect_duckdb(sample_dir) as connection:
        yield lambda statement: connection.sql(statement).fetchall()


def query(name: str, columns: str):
    return pytest.mark.parametrize(
        ("name", "columns"), [pytest.param(name, columns, id=name)]
    )


def count_training_tags(sql) -> dict[str, Counter]:
    tag_counts = defaultdict(Counter)
    for _, _, word, tag in sql(TAGGED_WORDS_SQL.format("train")):
        tag_counts[word][tag] += 1
    return tag_counts


@query(
    "bloom_forecast",
    "waterbody string, station string, reading_date date, alert_next_day boolean, probability double",
)
def test_forecast_beats_historical_alert_rate_baseline(rows, sql):
    examples = sql(FORECAST_EXAMPLES_SQL)
    assert_same_rows(
        [row[:4] for row in rows],
        [example for example in examples if example[2].year >= 2022],
    )
    base_rate = fmean(
        alert for *_, day, alert in examples if day.isoformat() < "2021-12-31"
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    assert sum((row[4] - row[3]) ** 2 for row in rows) <= 0.7 * sum(
        (base_rate - row[3]) ** 2 for row in rows
    )


@query(
    "oxygen_estimate",
    "waterbody string, station string, depth decimal(18,6), reading_date date, observed double, estimate double",
)
def test_oxygen_estimate_beats_historical_mean_baseline(rows, sql):
    cases = sql(OXYGEN_CASES_SQL)
    assert_same_rows(
        [row[:5] for row in rows], [case for case in cases if case[3].year >= 2022]
    )
    baseline = fmean(
        observed
        for *_, day, observed in cases
        if day.year < 2022 and observed is not None
    )
    labelled = [row for row in rows if row.observed is not None]
    assert all(math.isfinite(row.estimate) for row in rows)
    assert sum((row[5] - row[4]) ** 2 for row in labelled) <= 0.9 * sum(
        (baseline - row[4]) ** 2 for row in labelled
    )


@query("sentiment_classifier", "id string, hand_label string, predicted string")
def test_classifier_beats_majority_class_baseline(rows, sql):
    comments = sql(DATED_COMMENTS_SQL)
    assert_same_rows(
        [row[:2] for row in rows], [comment[:2] for comment in comments if comment[2]]
    )
    baseline = mode(
        label for _, label, is_holdout in comments if label in LABELS and not is_holdout
    )
    labelled = [row for row in rows if row.hand_label in LABELS]
    assert {row.predicted for row in rows} == set(LABELS)
    assert (
        fmean(row[2] == row[1] for row in labelled)
        >= fmean(baseline == row[1] for row in labelled) + 0.1
    )


@query(
    "sentiment_agreement",
    "by_rule string, predicted string, n_comments bigint, n_labelled bigint, n_rule_right bigint, n_model_right bigint",
)
def test_sentiment_agreement_counts_every_holdout_comment(rows, sql):
    labels = [label for _, label, is_holdout in sql(DATED_COMMENTS_SQL) if is_holdout]
    assert len({row[:2] for row in rows}) == len(rows) and sum(
        row.n_comments for row in rows
    ) == len(labels)
    assert sum(row.n_labelled for row in rows) == sum(
        label in LABELS for label in labels
    )
    assert all(
        row.n_rule_right == row.n_model_right
        for row in rows
        if row.by_rule == row.predicted
    )


@query(
    "word_tagger",
    "sentence_id bigint, word_no int, word string, tag string, predicted string",
)
def test_tagger_beats_most_frequent_tag_baseline(rows, sql):
    assert_same_rows([row[:4] for row in rows], sql(TAGGED_WORDS_SQL.format("test")))
    baseline = {
        word: max(sorted(tags), key=tags.get)
        for word, tags in count_training_tags(sql).items()
    }
    assert sum(row.predicted != row.tag for row in rows) < sum(
        baseline.get(row.word, "NOUN") != row.tag for row in rows
    )


@query(
    "annotate_new_posts",
    "row_no bigint, tokens array<string>, tags array<string>, predicted string",
)
def test_new_post_annotations_agree_with_dominant_tags_and_sentiment_scores(rows, sql):
    texts = sql(load_plain_sql("clean_microblog_text"))
    assert_same_rows(
        [row[:2] for row in rows],
        [(n, regex.findall(r"\P{White_Space}+", text)) for n, text in texts],
    )
    top_tags = {
        word: (*tags.most_common(1)[0], tags.total())
        for word, tags in count_training_tags(sql).items()
    }
    dominant_tags = {
        word: tag
        for word, (tag, n, total) in top_tags.items()
        if total >= 20 and n >= 0.9 * total
    }
    tagged_tokens = [
        pair for row in rows for pair in zip(row.tokens, row.tags, strict=True)
    ]
    assert (
        fmean(
            tag == dominant_tags[word]
            for word, tag in tagged_tokens
            if word in dominant_tags
        )
        >= 0.9
    )
    scores = dict(
        sql(f"SELECT row_no, compound FROM ({load_plain_sql('sentiment_scores')})")
    )
    pos_rate, neg_rate = (
        fmean(row[3] == "positive" for row in rows if scores[row[0]] * sign > 0.5)
        for sign in (1, -1)
    )
    assert pos_rate >= neg_rate + 0.15


@query(
    "pretrained_model_sentiment",
    "row_no bigint, id string, hand_label string, tuned_on boolean, predicted string, confidence double, "
    "compound double, by_rule string, agrees boolean",
)
def test_language_model_labels_every_body_and_beats_majority_class_baseline(rows, sql):
    assert_same_rows(
        [row[:1] for row in rows],
        sql("SELECT row_no FROM forum_comments WHERE body IS NOT NULL"),
    )
    baseline = mode(row.hand_label for row in rows if row.tuned_on)
    holdout = [
        (row.hand_label, row.predicted)
        for row in rows
        if row.hand_label in LABELS and not row.tuned_on
    ]
    assert (
        fmean(label == pred for label, pred in holdout)
        >= fmean(label == baseline for label, _ in holdout) + 0.1
    )


@query(
    "context_tagged_word_cloud",
    "source string, term string, term_rank int, n bigint, share double",
)
def test_word_cloud_ranks_content_words_for_both_sources(rows, sql):
    tags = dict(sql("FROM word_tags"))
    for source in ("forum", "microblog"):
        ranked = sorted(
            (row.term_rank, -row.n, row.term) for row in rows if row.source == source
        )
        assert [row[0] for row in ranked] == list(range(1, len(ranked) + 1)) and len(
            ranked
        ) >= 20
        assert ranked == sorted(ranked, key=lambda row: row[1:])
    assert (
        fmean(tags.get(row.term, "NOUN") in ("NOUN", "PROPN", "ADJ") for row in rows)
        > 0.9
    )


@query(
    "comment_topics",
    "row_no bigint, theme int, leading_words array<string>, share double",
)
def test_every_keyword_comment_has_a_distribution_over_distinct_topics(rows, sql):
    matches = sql(f"SELECT row_no FROM ({load_plain_sql('keyword_comments')})")
    assert_same_rows(
        [row[:2] for row in rows],
        [(row_no, topic) for (row_no,) in matches for topic in range(1, 7)],
    )
    shares = defaultdict(list)
    for row in rows:
        shares[row.row_no].append(row.share)
    assert (
        list(map(sum, shares.values())) == pytest.approx([1] * len(shares))
        and fmean(map(max, shares.values())) > 0.5
    )
    assert len({word for row in rows for word in row.leading_words}) >= 40


@query(
    "approx_value_quantiles",
    "waterbody string, variable string, units string, n_values bigint, "
    "p05 decimal(8,3), p50 decimal(8,3), p95 decimal(8,3)",
)
def test_approx_quantiles_are_group_values_within_one_percent_rank_error(rows, sql):
    not_null = "COLUMNS(['waterbody', 'variable', 'units', 'value']) IS NOT NULL"
    groups = sql(
        f"SELECT waterbody, variable, units, list(value) FROM readings WHERE {not_null} GROUP BY ALL"
    )
    groups = {group[:3]: group[3] for group in groups}
    assert_same_rows(
        [row[:4] for row in rows],
        [(*key, len(values)) for key, values in groups.items()],
    )
    for row in rows:
        values = groups[row[:3]]
        for q, estimate in zip((0.05, 0.5, 0.95), row[4:]):
            assert (
                estimate in values
                and sum(value < estimate for value in values)
                <= (q + 0.01) * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (q - 0.01) * len(values) - 1
            )


@query("approx_frequent_words", "word string, n_estimate bigint, n_total bigint")
def test_frequent_word_estimates_stay_within_error_bounds(rows, sql):
    stop_words = {token for (token,) in sql("FROM stop_words")}
    bodies = sql("SELECT body FROM forum_comments")
    words = (
        word
        for (body,) in bodies
        for word in regex.findall(r"\p{L}+", (body or "").lower())
    )
    counts = Counter(word for word in words if word not in stop_words)
    total = counts.total()
    assert {row.n_total for row in rows} == {total} and len(
        {row.word for row in rows}
    ) == len(rows)
    assert {word for word, n in counts.items() if n >= 0.001 * total} <= {
        row.word for row in rows
    }
    assert all(
        counts[word] >= 0.0008 * total and abs(n - counts[word]) <= 0.0002 * total
        for word, n, _ in rows
    )


def test_saved_models_run_inference_on_unseen_data(spark, tmp_path, awkward_dir):
    # The input has one synthetic comment, one synthetic post and the word lists, but no labelled text.
    lists = {
        name: generate_edge_case_tables(seed=1)[name]
        for name in ("sentiment_lexicon", "emoji_names", "stop_words")
    }
    texts = {
        "forum_comments": [(1, "a", None, None, "Good nets", None)],
        "microblog_posts": [(2, None, "Bad nets!")],
    }
    new_dir = write_tables(tmp_path / "new", lists | texts)
    models = str(tmp_path / "models")
    output = str(tmp_path)
    for model in ("word_tagger", "sentiment_classifier", "language_model"):
        main(["train", model, awkward_dir, models])
    main(["annotate", models, f"{new_dir}/microblog_posts.parquet", new_dir, output])
    main(["label-comments", models, new_dir, output])
    main(["tagged-terms", models, new_dir, output])
    store = TableStore(spark, output)
    assert_same_rows(
        store.read(ANNOTATED_POSTS).selectExpr("tokens", "size(tags)"),
        [(["bad", "nets"], 2)],
    )
    assert_same_rows(
        store.read(MODEL_LABELS).select("row_no", "by_rule"), [(1, "positive")]
    )
    assert TAGGED_TERMS in store
    with pytest.raises(KeyError, match="No table"):
        main(["label-comments", new_dir, new_dir, output])
