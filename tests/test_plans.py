"""Physical plans: pushed filters, pruned columns, pre-shuffle reduction, no Python rows."""

from __future__ import annotations

import contextlib
import io

import pytest

from wordtide.plans import changelog, chat, index, topic


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


BATCH_QUERIES = [
    changelog.parse_changelog_records, changelog.reject_reason_counts, changelog.count_resets,
    changelog.resent_changelog_records, changelog.index_drift_report, chat.chat_word_count,
    chat.guild_top_words, chat.ingest_filter_summary, index.terms_max,
    index.dashboard_tag_cloud_max, index.per_index_tag_clouds, index.long_words_over_cap,
    topic.word_count, topic.vocabulary_size, topic.running_count_changelog,
    topic.token_reconciliation, topic.split_message_tokens, chat.channel_top_words,
    chat.hourly_word_counts, chat.edit_word_delta, chat.late_event_report,
    chat.mention_and_link_counts, chat.word_first_seen, chat.bot_word_share, chat.chat_tag_cloud,
    changelog.index_vs_topic_reconciliation, topic.approx_vocabulary_size,
    index.approx_count_quantiles, index.terms_all_metrics, index.top_terms_doc_count_100,
]


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_no_python_and_no_pair_joins(spark, sf001, query):
    plan = plan_of(query(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_word_count_reduces_before_the_shuffle(spark, sf001):
    plan = plan_of(topic.word_count(spark, sf001))
    assert "partial_count" in plan
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(word" in line)
    assert any("partial_count" in line for line in lines[exchange:])


def test_index_pattern_reaches_the_scan(spark, sf001):
    plan = plan_of(index.terms_max(spark, sf001))
    assert "PushedFilters: [IsNotNull(index_name), StringStartsWith(index_name,wordidx)" in plan
    assert "ReadSchema: struct<index_name:string,word:string,word_count:bigint>" in plan


def test_clouds_use_top_k_not_a_full_sort(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(index.dashboard_tag_cloud_max(spark, sf001))


def test_per_group_top_lists_limit_before_the_shuffle(spark, sf001):
    for df in (chat.guild_top_words(spark, sf001), index.per_index_tag_clouds(spark, sf001)):
        plan = plan_of(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_collector_list_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan_of(chat.chat_word_count(spark, sf001))


def test_resets_scan_and_parse_the_changelog_once(spark, sf001):
    df = changelog.count_resets(spark, sf001)
    df.collect()
    final = plan_of(df).split("== Initial Plan ==")[0]
    assert final.count("Scan parquet") == 1
    assert final.count("parseJson") == 1
    assert "ReusedExchange" in final


@pytest.mark.parametrize("query", [topic.read_input_topic, chat.drop_own_messages])
def test_row_by_row_queries_do_not_shuffle(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "RoundRobin" not in plan
