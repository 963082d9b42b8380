"""Tests for keyword classification. All models, responses and API keys are fake."""

import io
import json
import math
import subprocess
import sys
import urllib.error
import urllib.request
from datetime import datetime
from unittest import mock

import pytest
from pyspark import TaskContext, cloudpickle

from tests.comparison import assert_rows_equal, create_df, fetch_sql_rows
from watchmill.domain import GENRES
from watchmill.errors import ConfigurationError
from watchmill.language_models import (
    ChatEndpoint,
    HintModel,
    ModelCaller,
    SamplingParams,
    parse_prompt_keywords,
    configured_model,
)
from watchmill.operators.inference import batch_keywords
from watchmill.plans.category_comparison import read_dictionary
from watchmill.plans.classification import CallPolicy, query_model, classify_genres
from watchmill.queries import classification as queries
from watchmill.queries import sql_fragments as sql
from watchmill.session import session_settings
from watchmill.sources import schemas
from watchmill.sources.data_folder import DataFolder
from watchmill.sources.response_log import ResponseLog

KEYWORDS = [
    "vtv3",
    " love ",
    "love",
    "potter",
    "zzz",
    "\ttab",
    "a#b",
    'a"b',
    "a\nb",
    "",
    None,
]
ANSWERS = {"vtv3": "TV Channel", "love": "Romance", "potter": "Drama", "zzz": "Other"}
ANSWERS |= {"\ttab": "Other"}
UNSENT_ROWS = [(keyword, None, "unsent") for keyword in ("a#b", 'a"b', "a\nb")]
SINGLE_KEYWORD_POLICY = CallPolicy(batch_size=1, concurrency=2)


@pytest.fixture
def keywords(spark):
    return create_df(spark, "keyword string", zip(KEYWORDS))


@pytest.fixture
def log(spark, tmp_path):
    return ResponseLog(spark, str(tmp_path / "log"))


def make_fake_model(complete_fn):
    class Fake:
        name = "fake"

        def complete(self, prompt, sampling):
            return complete_fn(prompt, sampling)

    return Fake()


def get_requested_keywords(log):
    return sorted(
        keyword for call in log.read().collect() for keyword in call["keywords"]
    )


def read_keyword_list(data_dir):
    rows = fetch_sql_rows(
        f"WITH {sql.LISTED_KEYWORDS} SELECT keyword FROM listed", data_dir
    )
    return sorted(keyword for (keyword,) in rows)


def read_sendable_keywords(data_dir):
    return [
        keyword
        for keyword in read_keyword_list(data_dir)
        if not set(keyword) & set('#"\r\n')
    ]


@pytest.mark.parametrize("count", [0, 1, 3, 4, 700])
def test_batches_contain_each_keyword_once_regardless_of_row_order(spark, count):
    words = [f"k{n}" for n in range(count)]
    batches = batch_keywords(
        create_df(spark, "keyword string", zip(words)), 3
    ).collect()
    assert sorted(word for batch in batches for word in batch["keywords"]) == sorted(
        words
    )
    assert all(1 <= len(batch["keywords"]) <= 3 for batch in batches)
    assert len({batch["batch_id"] for batch in batches}) == len(batches)
    assert len(batches) <= 1.05 * math.ceil(count / 3)
    reordered_df = create_df(spark, "keyword string", zip(words[::-1])).repartition(5)
    assert_rows_equal(batch_keywords(reordered_df, 3), batches)


def test_prompts_list_genres_and_end_with_batch_keywords(spark, odd_data):
    batches = queries.keyword_batch_prompts(spark, odd_data).collect()
    assert sorted(
        word for batch in batches for word in batch["keywords"]
    ) == read_keyword_list(odd_data)
    for _, words, prompt in batches:
        assert parse_prompt_keywords(prompt) == words
        assert all(text in prompt for text in [*GENRES, "keyword ### category"])


def test_raw_responses_cover_all_sendable_keywords(spark, odd_data):
    calls = queries.classify_batches(spark, odd_data).collect()
    lines = [line for call in calls for line in call["response"].split("\n")]
    assert sorted(
        line.rpartition(" ### ")[0] for line in lines
    ) == read_sendable_keywords(odd_data)


def test_append_preserves_existing_log_records(spark, odd_data):
    existing_df = (
        DataFolder(spark, odd_data).table("response_log").drop("call_id", "finished_at")
    )
    expected_df = existing_df.unionByName(queries.classify_batches(spark, odd_data))
    assert_rows_equal(queries.append_response_log(spark, odd_data), expected_df)


def test_rerun_makes_no_model_calls(keywords, log):
    first_run = query_model(keywords, HintModel(), log, CallPolicy(batch_size=2))
    assert_rows_equal(
        first_run.answers,
        [(*answer, "new") for answer in ANSWERS.items()] + UNSENT_ROWS,
    )
    second_run = query_model(keywords, HintModel(), log)
    assert_rows_equal(
        second_run.answers,
        [(*answer, "log") for answer in ANSWERS.items()] + UNSENT_ROWS,
    )
    assert (first_run.calls, second_run.calls) == (3, 0)
    assert get_requested_keywords(log) == sorted(ANSWERS)


def test_logs_failure_and_retries_only_failed_batch(keywords, log):
    def complete_or_time_out(prompt, sampling):
        if "potter" in parse_prompt_keywords(prompt):
            raise TimeoutError("no reply")
        return HintModel().complete(prompt, sampling)

    first_run = query_model(
        keywords, make_fake_model(complete_or_time_out), log, SINGLE_KEYWORD_POLICY
    )
    assert (first_run.calls, first_run.failed_calls) == (5, 1)
    assert_rows_equal(
        first_run.answers.filter("source = 'unanswered'"),
        [("potter", None, "unanswered")],
    )
    failed_df = (
        log.read().filter("error IS NOT NULL").select("keywords", "response", "error")
    )
    assert_rows_equal(failed_df, [(["potter"], None, "TimeoutError: no reply")])

    second_run = query_model(keywords, HintModel(), log, SINGLE_KEYWORD_POLICY)
    assert_rows_equal(
        second_run.answers.filter("source = 'new'"), [("potter", "Drama", "new")]
    )
    assert get_requested_keywords(log) == sorted([*ANSWERS, "potter"])


def test_interrupted_run_preserves_committed_responses(keywords, log, monkeypatch):
    original_append = log.append

    def append_then_interrupt(calls):
        original_append(calls)
        if get_requested_keywords(log):
            raise InterruptedError

    policy = CallPolicy(batch_size=1, concurrency=1, calls_per_commit=2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(log, "append", append_then_interrupt)
        query_model(keywords, HintModel(), log, policy)
    assert 0 < len(get_requested_keywords(log)) < len(ANSWERS)
    query_model(keywords, HintModel(), log, policy)
    assert get_requested_keywords(log) == sorted(ANSWERS)


def test_task_retry_does_not_duplicate_log_records(keywords, log):
    def crash_on_first_attempt(prompt, sampling):
        if TaskContext.get().attemptNumber() == 0 and "zzz" in parse_prompt_keywords(
            prompt
        ):
            raise SystemExit
        return HintModel().complete(prompt, sampling)

    run = query_model(
        keywords, make_fake_model(crash_on_first_attempt), log, SINGLE_KEYWORD_POLICY
    )
    assert (run.calls, run.failed_calls) == (5, 0)
    assert get_requested_keywords(log) == sorted(ANSWERS)


def test_pickled_model_caller_runs_without_package_installed():
    executor_script = (
        "import pickle, sys; sys.modules['watchmill'] = None; "
        "caller = pickle.load(sys.stdin.buffer); "
        "print(caller.model.complete('[\"vtv3\"]', caller.sampling))"
    )
    pickled_caller = cloudpickle.dumps(ModelCaller(HintModel(), SamplingParams()))
    output = subprocess.check_output(
        [sys.executable, "-c", executor_script], input=pickled_caller, timeout=120
    )
    assert output.strip() == b"vtv3 ### TV Channel"


def test_retries_logged_keywords_without_valid_answer(spark, keywords, log):
    finished_at = datetime(2022, 8, 3)
    interrupted_run_rows = [
        (
            1,
            "a",
            finished_at,
            ["vtv3", "love", "zzz"],
            "vtv3\nlove ### \nzzz ### Z\nzzz ### Y",
            None,
        ),
        (2, "b", finished_at, ["potter"], "potter ### Action", "cut off"),
    ]
    log.append(create_df(spark, schemas.RESPONSE_LOG, interrupted_run_rows))
    answers_df = query_model(keywords, HintModel(), log).answers
    assert_rows_equal(answers_df.filter("source = 'log'"), [("zzz", "Y", "log")])
    assert answers_df.filter("source = 'new'").count() == 4


def test_retries_keywords_with_invalid_genre(keywords, log):
    classify_genres(keywords, HintModel(), log)
    genres_df = classify_genres(
        keywords, make_fake_model(lambda *_: "Sure!\nzzz ### News"), log
    )
    assert_rows_equal(
        genres_df.filter("source = 'new'"), [("zzz", "News", "new", "fake")]
    )
    assert get_requested_keywords(log) == sorted([*ANSWERS, "zzz", "\ttab"])


def test_exports_log_as_label_file(spark, keywords, log, tmp_path):
    query_model(keywords, HintModel(), log, SINGLE_KEYWORD_POLICY)
    log.export_label_text(str(tmp_path / "labels"))
    assert_rows_equal(read_dictionary(spark, str(tmp_path / "labels")), ANSWERS.items())


@pytest.mark.parametrize("query", [queries.model_genres, queries.model_titles])
def test_model_queries_raise_without_configured_model(spark, odd_data, query):
    with pytest.raises(ConfigurationError):
        query(spark, odd_data)


def test_model_queries_return_endpoint_answers(spark, odd_data, monkeypatch):
    class FakedEndpoint(ChatEndpoint):
        """The real client, with its HTTP layer mocked inside the Spark task."""

        def complete(self, prompt, sampling):
            def urlopen(request, timeout):
                sent_prompt = json.loads(request.data)["messages"][-1]["content"]
                answer = "A Title" if "### title" in sent_prompt else "News"
                content = "\n".join(
                    f"{keyword} ### {answer}"
                    for keyword in parse_prompt_keywords(sent_prompt)
                )
                response = {"choices": [{"message": {"content": content}}]}
                return io.BytesIO(json.dumps(response).encode())

            with mock.patch("urllib.request.urlopen", urlopen):
                return super().complete(prompt, sampling)

    endpoint = FakedEndpoint("http://model.invalid/v1", "small")
    monkeypatch.setattr(queries, "configured_model", lambda _: endpoint)
    genres = {
        row[0]: row[1:] for row in queries.model_genres(spark, odd_data).collect()
    }
    titles = {
        row[0]: row[1:] for row in queries.model_titles(spark, odd_data).collect()
    }
    assert sorted(genres) == sorted(titles) == read_keyword_list(odd_data)
    assert genres["VTV3"] == ("News", "new", "small")
    assert titles["BÓNG ĐÁ ANH"] == ("A Title", "new", "small")


def test_few_shot_prompts_use_most_searched_consistently_labelled_keywords(
    spark, data_dir
):
    sendable_predicate = r"""NOT regexp_matches(keyword, '[#"\r\n]')"""
    examples_sql = f"""
        WITH {sql.LABEL_ENTRIES}, {sql.SEARCHES}, agreed AS (
            SELECT keyword, min(category) AS genre FROM entries WHERE {sql.HAS_VALID_GENRE} AND {sendable_predicate}
            GROUP BY keyword HAVING count(DISTINCT category) = 1
        )
        SELECT keyword || ' ### ' || genre FROM searches JOIN agreed USING (keyword)
        GROUP BY keyword, genre
        QUALIFY row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC, keyword) = 1
        ORDER BY count(*) DESC, keyword LIMIT 7
    """
    unlabelled_sql = f"""
        WITH {sql.GENRES}, {sql.LISTED_KEYWORDS}
        SELECT keyword FROM listed ANTI JOIN genres USING (keyword) WHERE {sendable_predicate}
    """
    examples, unlabelled = (
        [row[0] for row in fetch_sql_rows(s, data_dir)]
        for s in (examples_sql, unlabelled_sql)
    )
    batches = queries.worked_example_prompts(spark, data_dir).collect()
    assert sorted(
        keyword for batch in batches for keyword in batch["keywords"]
    ) == sorted(unlabelled)
    assert len(batches) <= 2 * math.ceil(len(unlabelled) / 100)
    for _, keywords, batch_examples, prompt in batches:
        assert batch_examples == examples and set(examples) <= set(prompt.split("\n"))
        assert parse_prompt_keywords(prompt) == keywords and all(
            genre in prompt for genre in GENRES
        )


@pytest.fixture
def http(monkeypatch):
    """Mock HTTP responses from a queue of status codes, without opening a connection."""
    statuses, requests = [], []

    def urlopen(request, timeout):
        requests.append(request)
        if (status := statuses.pop(0)) != 200:
            raise urllib.error.HTTPError(
                request.full_url, status, "refused", None, io.BytesIO()
            )
        return io.BytesIO(b'{"choices": [{"message": {"content": "a ### News"}}]}')

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    return statuses, requests


ENDPOINT = ChatEndpoint(
    "http://model.invalid/v1/", "small", retries=2, first_pause_seconds=0
)


def test_endpoint_request_includes_prompt_sampling_params_and_api_key(
    http, monkeypatch
):
    statuses, requests = http
    statuses += [429, 503, 200]
    monkeypatch.setenv("WATCHMILL_MODEL_KEY", "made-up")
    assert ENDPOINT.complete("hello", SamplingParams()) == "a ### News"
    assert requests[-1].full_url == "http://model.invalid/v1/chat/completions"
    assert requests[-1].get_header("Authorization") == "Bearer made-up"
    assert json.loads(requests[-1].data) == {
        "model": "small",
        "messages": [{"role": "user", "content": "hello"}],
        "temperature": 0.0,
        "top_p": 0.9,
        "max_tokens": 8192,
    }


@pytest.mark.parametrize("replies", [[401], [503, 503, 503]])
def test_endpoint_raises_on_non_retryable_error_or_exhausted_retries(http, replies):
    statuses, requests = http
    statuses += replies
    with pytest.raises(urllib.error.HTTPError):
        ENDPOINT.complete("hello", SamplingParams())
    assert len(requests) == len(replies)


def test_endpoint_config_requires_url_and_model_name(spark):
    assert configured_model(spark) is None
    with session_settings(spark, {"spark.watchmill.model.url": "http://model.invalid"}):
        with pytest.raises(ConfigurationError):
            configured_model(spark)
        with session_settings(spark, {"spark.watchmill.model.name": "small"}):
            assert configured_model(spark) == ChatEndpoint(
                "http://model.invalid", "small"
            )
