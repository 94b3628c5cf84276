"""Tests for query plan properties that matter at cluster scale: scans, shuffles and skew."""

from __future__ import annotations

import os
import re
import tempfile
from collections import Counter
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from palaver import files
from palaver.incremental import folders as mixed_folders
from palaver.operators import words as word_counts
from palaver.operators.assembly import assemble_messages
from palaver.operators.blocks import partition_and_mark_blocks
from palaver.operators.counting import count_top_k_candidates, rank_single_block_chats
from palaver.operators.feed import post_order
from palaver.operators.report import render_report
from palaver.operators.statistics import chat_stats, top_items
from palaver.options import Limit, StatOptions
from palaver.plans.activity.jobs import daily_activity
from palaver.plans.inputs import FEED_MAPPING
from palaver.plans.reports import jobs as report_jobs
from palaver.plans.statistics import jobs
from palaver.plans.streams.jobs import stream_upload_stats
from palaver.sinks import moods, reports
from palaver.sources.mapping import messages_from_table
from palaver.sources.tables import read_table
from palaver.streaming import exports
from palaver.streaming.copies import deduplicate_within_arrow_batches
from palaver.workspace import materialize, create_scratch_folder, scratch_scope
from tests.builders import make_df, messages, collect_sorted, make_header_line


def get_final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_chat_stats_runs_in_jvm_and_shuffles_by_block_once(spark, small_dir):
    plan = get_final_plan(jobs.chat_stats(spark, small_dir))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )
    assert (
        len(re.findall(r"- Exchange hashpartitioning\(chat_id\S+ seq_block", plan)) == 1
    )
    assert re.search(r"BroadcastHashJoin \[item\S+ \[_listed", plan)


@pytest.mark.parametrize("job", [jobs.chat_stats, jobs.top_words])
def test_lines_are_scanned_twice_and_only_continuations_are_collected(
    spark, small_dir, job
):
    plan = get_final_plan(job(spark, small_dir))
    # A third scan reads only chat_id and line_no.
    scans = re.findall(r"FileScan parquet \[chat_id#\w+,line_no#\w+(,line)?", plan)
    assert sorted(scans) == ["", ",line", ",line"]
    assert set(re.findall(r"collect_\w+\((\w+\(\w+)", plan)) == {"struct(line_no"}


@pytest.mark.parametrize("broadcasts", [True, False])
@pytest.mark.parametrize("job", [jobs.chat_stats, jobs.top_words])
def test_texts_are_sorted_and_tokenized_once(
    spark, small_dir, settings, job, broadcasts
):
    if not broadcasts:
        settings("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_final_plan(job(spark, small_dir))
    assert len(re.findall(r"Sort \[.*is_tail", plan)) == 1
    assert len(re.findall(r"Generate posexplode\(.*split\(text", plan)) == 1


@pytest.mark.parametrize("job", [jobs.chat_stats, jobs.top_words])
def test_tokens_are_aggregated_before_exploding_to_chat_scope(spark, small_dir, job):
    plan = get_final_plan(job(spark, small_dir))
    # Plans list operators in reverse execution order.
    after_tokenizing = plan[
        : re.search(r"Generate posexplode\(.*split\(text", plan).start()
    ]
    assert after_tokenizing.rindex("HashAggregate") > after_tokenizing.rindex(
        "Generate explode"
    )


@pytest.mark.parametrize("job", [jobs.media_count, daily_activity])
def test_media_counts_do_not_collect_continuation_lines(spark, small_dir, job):
    assert "collect_list" not in get_final_plan(job(spark, small_dir))


def test_counts_words_in_block_of_very_long_lines(spark):
    words_expr = "array_join(transform(sequence(1, 3000), n -> concat('word', id % 64, '-', n)), ' ')"
    line_expr = f"concat('3/1/24, 12:00 - Ann: top ', {words_expr}) AS line"
    lines = spark.range(4096).selectExpr("1L AS chat_id", "id AS line_no", line_expr)
    top_words = top_items(assemble_messages(materialize(lines)), "word").where(
        "sender IS NULL"
    )
    assert collect_sorted(top_words, "rank", "item", "n")[:2] == [
        (1, "top", 4096),
        (2, "word0-1", 64),
    ]


def test_header_only_statistic_skips_text_assembly(spark, small_dir):
    plan = get_final_plan(jobs.top_senders(spark, small_dir))
    assert plan.count("FileScan") == 1 and "collect_list" not in plan


def test_spark_job_count_does_not_grow_with_senders_and_chats(spark):
    def count_spark_jobs(size: int) -> int:
        # Build `size` synthetic chats with `size` senders each.
        export = [
            line
            for n in range(size)
            for line in (make_header_line(f"S{n}", "hi"), "more")
        ]
        spark.sparkContext.setJobGroup(f"size {size}", "count the jobs")
        chat_stats(messages(spark, *[export] * size)).collect()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"size {size}"))

    assert count_spark_jobs(40) <= count_spark_jobs(2)


def test_skewed_export_is_spread_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = spark.range(240_000).selectExpr(
        "if(id < 80000, -1, id div 100) AS chat_id",
        "id AS line_no",
        "if(id % 5 = 4, 'more', '3/1/24, 12:00 - Ann: made up') AS line",
    )
    sizes_df = (
        assemble_messages(lines)
        .groupBy(F.spark_partition_id())
        .agg(F.sum(F.length("text")))
    )
    partition_sizes = [size for _, size in sizes_df.collect()]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_same_timestamp_burst_is_split_into_blocks_but_small_chats_are_not(spark):
    feed = spark.range(30_000).selectExpr(
        "id AS message_id",
        "if(id % 3 = 0, -1, id div 30) AS chat_id",
        "1L AS sender_id",
        "TIMESTAMP_NTZ '2024-03-01 10:00:00.000001' AS sent_at",
        "'text' AS msg_type",
    )
    blocks = feed.groupBy("chat_id", post_order(feed).block).count().collect()
    assert max(row["count"] for row in blocks) < 30_000 / 16
    assert sum(row.chat_id >= 0 for row in blocks) == 1000


def test_pre_shuffle_deduplication_keeps_one_copy_per_arrow_batch(spark):
    df = spark.range(0, 3000, 1, 4).selectExpr(
        "if(id % 3 = 0, -1, id) AS id", "int(NULL) AS x"
    )
    id_counts = Counter(
        row.id for row in deduplicate_within_arrow_batches(df).collect()
    )
    assert id_counts.pop(-1) == 4
    assert id_counts == Counter(n for n in range(3000) if n % 3)


def test_chat_top_word_need_not_rank_first_in_any_block(spark):
    rows = [
        (1, block * 10**6, "A", f"own{block} own{block} shared") for block in range(3)
    ]
    rows.append((2, 1, "A", "top top rare"))
    texts = make_df(
        spark, "chat_id bigint, seq bigint, sender string, text string", rows
    )
    counts = count_top_k_candidates(
        partition_and_mark_blocks(texts, "text"), ["word"], {"word": Limit(1, 1)}
    )
    counts = counts.where(F.col("sender").isNull())
    assert collect_sorted(counts, "chat_id", "item", "n")[3:] == [
        (1, "shared", 3),
        (2, "top", 2),
    ]


def test_chat_top_word_need_not_rank_first_for_any_sender(spark):
    chat = [
        make_header_line("A", "a a a x x shared shared"),
        make_header_line("B", "b b b y y shared shared"),
    ]
    options = StatOptions(limits={"word": Limit(chat=4, sender=1)})
    top_words = top_items(messages(spark, chat), "word", options=options)
    assert collect_sorted(top_words, "sender", "rank", "item") == [
        *((None, rank, item) for rank, item in enumerate(["shared", "a", "b", "x"], 1)),
        ("A", 1, "a"),
        ("B", 1, "b"),
    ]


def test_top_long_words_filters_short_words_before_aggregation(spark, small_dir):
    plan = get_final_plan(jobs.top_long_words(spark, small_dir))
    # Plans list operators in reverse execution order.
    before_aggregation = plan[plan.rindex("partial_sum(") :]
    assert re.search(r"Filter .*octet_length.*item", before_aggregation)


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        (file,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or tempfile.gettempdir()
        )
        path = urlparse(file).path
        assert path.startswith(urlparse(shared_dir).path) and os.path.exists(path)
    assert not os.path.exists(path)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def get_shuffle_partition_counts(df, keys: str) -> list[int]:
    """Return the distinct explicit partition counts of shuffles on the space-separated ``keys``."""
    keys_pattern = " ".join(rf"{key}#\S+" for key in keys.split())
    matches = re.findall(
        rf"partitioning\({keys_pattern} (\d+)\), REPARTITION_BY_NUM", get_final_plan(df)
    )
    return sorted(set(map(int, matches)))


@pytest.fixture
def large_export(spark, settings):
    """Return a factory for synthetic chats, some multi-block, sized for a given task count."""
    line_expr = "concat('3/1/24, 12:00 - S', id % 3, ': word', id % 7, ' and and ', id % 11) AS line"
    df = spark.range(0, 600, 1, 1)
    lines = materialize(
        df.selectExpr("least(id div 50, 5) AS chat_id", "id * 30 line_no", line_expr)
    )
    input_bytes = sum(
        os.path.getsize(urlparse(file).path) for file in lines.inputFiles()
    )

    def assemble_with_task_count(n_tasks: int):
        settings("spark.palaver.inputBytesPerTask", -(-input_bytes // n_tasks))
        return assemble_messages(lines)

    return assemble_with_task_count


@pytest.mark.parametrize("operator", [chat_stats, word_counts.top_word_pairs])
def test_counting_partitions_scale_with_input_size(large_export, operator):
    expected = Counter(operator(large_export(1)).collect())
    result = operator(large_export(20))
    assert get_shuffle_partition_counts(result, "chat_id seq_block") == [20]
    assert get_shuffle_partition_counts(result, "chat_id sender item") == [20]
    assert Counter(result.collect()) == expected


def test_corpus_top_items_partitions_scale_with_input_size(large_export):
    result = word_counts.corpus_top_items(large_export(20), k=1)
    assert get_shuffle_partition_counts(result, "chat_id seq_block") == [20]
    assert get_shuffle_partition_counts(result, "chat_id item") == [20]
    assert collect_sorted(result) == [
        ("long_word", 1, "word0", 86, 6),
        ("text", 1, "word0 and and 0", 8, 5),
        ("word", 1, "and", 1200, 6),
    ]


def test_short_chat_word_counts_need_no_shuffle_after_tokenizing(large_export):
    result = word_counts.scoped_word_counts(large_export(20))
    assert get_shuffle_partition_counts(result, "chat_id seq_block") == [20]
    # Plans list operators in reverse execution order.
    subplan = re.search(
        r"(?s)Window \[sum\(n#.*?Generate posexplode", get_final_plan(result)
    )
    assert "Exchange" not in subplan.group()
    chat_counts = result.where("word = 'and' AND sender IS NULL")
    assert collect_sorted(chat_counts, "chat_id", "n", "n_messages", "share") == [
        *((chat_id, 100, 50, 0.5) for chat_id in range(5)),
        (5, 700, 350, 0.5),
    ]


@pytest.fixture
def stored_for_20_tasks(settings):
    """Return a function that materializes a DataFrame and sets bytes per task to get 20 tasks."""

    def materialize_and_configure(df):
        materialized_df = materialize(df)
        input_bytes = sum(
            os.path.getsize(urlparse(file).path)
            for file in materialized_df.inputFiles()
        )
        settings("spark.palaver.inputBytesPerTask", -(-input_bytes // 20))
        return materialized_df

    return materialize_and_configure


def test_text_write_partitions_scale_with_input_size(
    spark, stored_for_20_tasks, monkeypatch, tmp_path
):
    partition_counts = []
    original_in_folder = files.in_folder

    def record_partition_count(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_in_folder(df, *args)

    monkeypatch.setattr(files, "in_folder", record_partition_count)
    chunks = spark.range(9).selectExpr(
        "id", "string(id % 3) AS file", "string(id) AS text"
    )
    assert (
        files.write_text_files(stored_for_20_tasks(chunks), str(tmp_path), ["id"]) == 3
    )
    assert partition_counts == [20]
    assert [(tmp_path / name).read_text() for name in "012"] == ["036", "147", "258"]


@pytest.fixture
def small_tasks(awkward_dir, settings):
    """Lower bytes per task so ``awkward_dir`` needs more than the default shuffle partitions."""
    settings("spark.sql.shuffle.partitions", 2)
    input_bytes = os.path.getsize(f"{awkward_dir}/export_lines.parquet")
    settings("spark.palaver.inputBytesPerTask", input_bytes // 3)


def get_text_shuffle_origins(df) -> list[str]:
    """Return the origin (e.g. ``REPARTITION_BY_NUM``) of each text shuffle by chat and block."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Plans list operators in reverse execution order.
    subplan = re.search(r"(?s)Generate \w*explode\([^\n]*text#.*?Union", plan).group()
    return re.findall(
        r"Exchange hashpartitioning\(chat_id\S+ seq_block\S+ \d+\), (\w+)", subplan
    )


def test_regional_chat_stats_reuses_assembly_partitioning(
    spark, awkward_dir, small_tasks
):
    assert get_text_shuffle_origins(jobs.regional_chat_stats(spark, awkward_dir)) == [
        "REPARTITION_BY_NUM"
    ]


def test_assembly_for_counting_returns_same_messages(spark, awkward_dir, small_tasks):
    lines = read_table(spark, awkward_dir, "export_lines")
    actual = assemble_messages(lines, for_counting=True).collect()
    assert Counter(actual) == Counter(assemble_messages(lines).collect())


def test_report_rendering_partitions_scale_with_input_size(spark, stored_for_20_tasks):
    scope_exprs = ("id div 2 AS chat_id", "if(id % 2 = 0, NULL, 'Ann') AS sender")
    stats = spark.range(40).selectExpr(
        *(
            *scope_exprs,
            "nvl2(sender, 'individual', 'combined') AS scope",
            "'media' AS stat",
        ),
        *(
            "1 AS rank",
            "string(NULL) item",
            "id AS n",
            "date(NULL) from_day",
            "date(NULL) to_day",
        ),
    )
    result = render_report(stored_for_20_tasks(stats))
    assert get_shuffle_partition_counts(result, "_scope") == [20]
    assert Counter(result.collect()) == Counter(render_report(stats).collect())


@pytest.mark.parametrize("broadcasts", [True, False])
def test_app_messages_are_scanned_and_tokenized_once(
    spark, awkward_dir, settings, broadcasts
):
    if not broadcasts:
        settings("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_final_plan(jobs.app_chat_stats(spark, awkward_dir))
    assert len(re.findall(r"FileScan parquet \[message_id", plan)) == 1
    assert len(re.findall(r"Generate posexplode\(.*split\(text", plan)) == 1


def test_top_words_reuses_assembly_partitioning(spark, awkward_dir, small_tasks):
    assert get_text_shuffle_origins(jobs.top_words(spark, awkward_dir)) == [
        "REPARTITION_BY_NUM"
    ]


@pytest.fixture
def given_to(monkeypatch):
    """Return a helper that aborts a job when it calls a given function and returns the call args."""

    def capture_call_args(module, function_name: str, job):
        abort_mock = Mock(side_effect=InterruptedError)
        monkeypatch.setattr(module, function_name, abort_mock)
        with pytest.raises(InterruptedError):
            job()
        return abort_mock.call_args

    return capture_call_args


def test_app_mood_job_skips_date_and_time_formatting(spark, awkward_dir, given_to):
    call = given_to(
        moods, "materialize", lambda: report_jobs.app_mood_and_gist(spark, awkward_dir)
    )
    assert {"date_raw", "time_raw"}.isdisjoint(call.args[0].columns)


def test_top_long_words_reuses_assembly_partitioning(spark, awkward_dir, small_tasks):
    assert get_text_shuffle_origins(jobs.top_long_words(spark, awkward_dir)) == [
        "REPARTITION_BY_NUM"
    ]


@pytest.fixture
def folders(tmp_path, settings):
    """Return input and output directories for a synthetic export that needs several tasks."""
    settings("spark.sql.shuffle.partitions", 2)
    settings("spark.palaver.inputBytesPerTask", 200)
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "chat.txt").write_text(make_header_line("Ann", "hello there"))
    return str(tmp_path / "in"), str(tmp_path / "out")


def test_export_reports_reuse_assembly_partitioning(spark, folders, given_to):
    call = given_to(
        reports, "chat_stats", lambda: reports.write_export_reports(spark, *folders)
    )
    assert get_text_shuffle_origins(chat_stats(*call.args, **call.kwargs)) == [
        "REPARTITION_BY_NUM"
    ]


def test_top_texts_reuses_assembly_partitioning(spark, awkward_dir, small_tasks):
    assert get_text_shuffle_origins(jobs.top_texts(spark, awkward_dir)) == [
        "REPARTITION_BY_NUM"
    ]


def test_stream_upload_stats_reuses_assembly_partitioning(
    spark, awkward_dir, settings, monkeypatch
):
    settings("spark.sql.shuffle.partitions", 2)
    settings("spark.palaver.inputBytesPerTask", 200)
    abort_mock = Mock(side_effect=InterruptedError)
    monkeypatch.setattr(exports, "chat_stats", abort_mock)
    with pytest.raises(StreamingQueryException):
        stream_upload_stats(spark, awkward_dir)
    stats = chat_stats(
        *abort_mock.call_args.args, lines=abort_mock.call_args.kwargs["lines"]
    )
    assert get_text_shuffle_origins(stats) == ["REPARTITION_BY_NUM"]


def planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def made_up_feed(spark):
    """Return a synthetic feed of one long chat and ten short ones, with every message duplicated."""
    df = spark.range(3000).selectExpr(
        "id AS message_id",
        "if(id < 30, id div 3, -1) AS chat_id",
        "nullif(id % 4, 3) AS sender_id",
        "concat('word', id % 7, ' and 😂 ', id % 11) AS body",
        "timestampadd(HOUR, nullif(id % 99, 0), TIMESTAMP_NTZ '2024-03-01 10:00:00') AS sent_at",
        "'text' AS msg_type",
    )
    return materialize(df.union(df))


def test_mapping_for_counting_returns_same_messages_with_one_shuffle(
    spark, made_up_feed
):
    users = make_df(
        spark, "user_id bigint, display_name string", [(0, "A"), (0, "B"), (1, None)]
    )
    actual = messages_from_table(
        made_up_feed, FEED_MAPPING, users, for_counting=True
    ).collect()
    expected = messages_from_table(made_up_feed, FEED_MAPPING, users).collect()
    assert Counter(row[:-2] for row in actual) == Counter(map(tuple, expected))
    assert all(row.is_whole == (row.chat_id >= 0) for row in actual)
    string_sender_df = made_up_feed.withColumn("sender_id", F.expr("string(sender_id)"))
    marked_df = partition_and_mark_blocks(
        messages_from_table(string_sender_df, FEED_MAPPING, for_counting=True), "text"
    )
    assert planned(marked_df).count("Exchange") == 1


def test_stored_stats_shuffle_only_multi_block_chat_counts(large_export):
    chats = materialize(large_export(1))
    marked_df = partition_and_mark_blocks(chats, "text")
    ranked_df, multi_block_df = rank_single_block_chats(
        marked_df, ["word"], {"word": Limit(1, 0)}
    )
    # The line numbers of chats 2 and 5 cross a block boundary.
    assert collect_sorted(ranked_df, "chat_id", "item", "n") == [
        (n, "and", 100) for n in (0, 1, 3, 4)
    ]
    assert {row.chat_id for row in multi_block_df.collect()} == {2, 5}
    assert Counter(chat_stats(chats, stored=True).collect()) == Counter(
        chat_stats(chats).collect()
    )


def test_reports_are_rendered_and_written_with_one_shuffle(
    spark, settings, given_to, tmp_path
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    # Synthetic chats.
    chats = messages(
        spark,
        [make_header_line("Bo", "hi"), make_header_line("Ann", "hello")],
        [make_header_line("Cy", "bye")],
    )
    stats = materialize(chat_stats(chats))
    actual = render_report(stats, True, by_chat=True).collect()
    assert Counter(actual) == Counter(render_report(stats, True).collect())
    write_args = stats, True, reports.chat_report_file(), str(tmp_path)
    call = given_to(files, "in_folder", lambda: reports.write_reports(*write_args))
    assert planned(call.args[0]).count("Exchange") == 1


def test_reports_are_not_shuffled_or_joined_after_read_back(spark, awkward_dir):
    plan = planned(report_jobs.refresh_app_reports(spark, awkward_dir))
    # Plans list operators in reverse execution order.
    assert not re.search("Exchange|Join", plan[: plan.index("MapInArrow")])


@pytest.fixture
def repetitive_turns(spark, settings):
    """Return synthetic turns that are tiny on disk but whose uncompressed text needs 20 tasks."""
    settings("spark.palaver.textBytesPerTask", 10_500)
    turn_exprs = (
        "id div 2 AS chat_id",
        "id AS seq",
        "'Ann' AS sender",
        "repeat('word ', 200) AS text",
    )
    return materialize(spark.range(200).selectExpr(*turn_exprs))


def test_stored_message_partitions_scale_with_text_size(repetitive_turns):
    result = top_items(repetitive_turns, "word")
    assert get_shuffle_partition_counts(result, "chat_id seq_block") == [20]
    assert collect_sorted(result, "item", "n") == [("word", 400)] * 200


def test_folder_stats_are_keyed_by_numeric_id_instead_of_path(spark, folders, given_to):
    job = mixed_folders.process_folder
    call = given_to(mixed_folders, "chat_stats", lambda: job(spark, *folders))
    assert dict(call.args[0].dtypes)["chat_id"] == "bigint"


def test_folder_reports_are_not_broadcast(spark, awkward_dir):
    plan = planned(report_jobs.process_mixed_folder(spark, awkward_dir))
    assert re.search(r"max\(text", plan)
    assert not re.search(r"BroadcastExchange.*\n.*max\(text", plan)


def test_undated_turns_are_shuffled_once_into_partitions_sized_by_text(
    repetitive_turns, tmp_path
):
    turns = repetitive_turns.toDF("conv_id", "turn", "role", "text")
    turns.write.parquet(f"{tmp_path}/conversations.parquet")
    result = jobs.undated_chat_stats(turns.sparkSession, str(tmp_path))
    assert get_shuffle_partition_counts(result, "chat_id seq_block") == [20]
    # Plans list operators in reverse execution order.
    assert get_final_plan(result).split("Generate posexplode")[1].count("Exchange") == 1
    assert (
        collect_sorted(result.where("stat = 'word'"), "item", "n")
        == [("word", 400)] * 200
    )
