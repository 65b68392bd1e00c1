"""All model responses in these tests are synthetic."""

import itertools
import json
import os
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from gondola.classification import answers, batches, queries
from gondola.classification.answer_book import AnswerStore
from gondola.classification.classifiers import (
    FAILED_CALL,
    Completion,
    Request,
    keyword_classifier,
)
from gondola.classification.job import ClassificationJob, ClassifierError
from gondola.classification.pending import distinct_products
from gondola.classification.salvage import find_records
from gondola.sources import files, tables
from gondola.sources.lakehouse import (
    ABANDONED,
    CLASSIFIED,
    FEATURES,
    MODEL_CALLS,
    REJECTS,
    SILVER,
)
from gondola.sources.schemas import ANSWER_FIELDS, CATEGORIES, EDIBILITY
from tests import plain
from tests.awkward_rows import PRODUCTS, make_answer
from tests.support import (
    fail_on_nth_call,
    make_dataframe,
    sort_rows,
    get_physical_plan,
    rows_of,
    read_snapshot_rows,
)


@pytest.fixture
def book(spark, lakehouse):
    return AnswerStore(spark, lakehouse)


@pytest.fixture
def add_to_silver(spark, lakehouse):
    tables.create(spark, lakehouse.table(SILVER), "product string")
    return lambda products: tables.append(
        make_dataframe(spark, zip(products), SILVER).coalesce(1),
        lakehouse.table(SILVER),
    )


def count_requests_per_product(store):
    calls = rows_of(store.read(MODEL_CALLS).select("products"))
    return Counter(product for (products,) in calls for product in products)


def classified_items(store):
    return [item for (item,) in rows_of(store.read(CLASSIFIED).select("item"))]


def classify_by_keyword(product):
    return json.loads(keyword_classifier(Request("", [product], 1100)).response)[0]


@pytest.mark.parametrize(
    "query", [queries.classify_pending_products, queries.stream_classify_new_products]
)
def test_every_pending_product_is_classified(spark, sf_dir, query):
    appended = query(spark, sf_dir)
    pending = plain.pending_products(
        read_snapshot_rows(sf_dir, SILVER), read_snapshot_rows(sf_dir, CLASSIFIED)
    )
    expected = (
        {**classify_by_keyword(product), "id": plain.md5(product)}
        for product in pending
    )
    assert rows_of(appended) == sort_rows(
        [row[name] for name in appended.columns] for row in expected
    )


def test_calls_use_full_batches_and_rerun_is_idempotent(
    spark, lakehouse, book, add_to_silver
):
    add_to_silver([*PRODUCTS[:23], PRODUCTS[0], None])
    job = ClassificationJob(lakehouse, keyword_classifier, calls_per_commit=2)
    job.run(spark)
    job.run(spark)
    calls = rows_of(book.read(MODEL_CALLS).select("call_id", "products"))
    assert [len(products) for _, products in calls] == [10, 10, 3]
    assert (
        sum((products for _, products in calls), [])
        == classified_items(book)
        == sorted(PRODUCTS[:23])
    )


def test_pending_products_are_materialized_before_sorting(
    spark, lakehouse, book, add_to_silver, monkeypatch
):
    plans = []

    def assign_batches_spy(products, batch_size, original=batches.assign_batches):
        plans.append(get_physical_plan(products))
        return original(products, batch_size)

    monkeypatch.setattr(batches, "assign_batches", assign_batches_spy)
    add_to_silver(["Suco 1L", "Suco 1L", "", None])
    ClassificationJob(lakehouse, keyword_classifier).run(spark)
    assert classified_items(book) == ["", "Suco 1L"]
    assert len(plans) == 1 and "Join" not in plans[0]


def test_classifier_receives_rendered_prompt_and_max_tokens(
    spark, lakehouse, book, add_to_silver
):
    def echo_classifier(request):
        return Completion(request.prompt, "stop", request.max_tokens)

    add_to_silver(['a, "b" {c} 5%', "d"])
    ClassificationJob(
        lakehouse, echo_classifier, max_tokens=77, instruction="Diga"
    ).run(spark)
    calls = rows_of(book.read(MODEL_CALLS).select("response", "prompt_tokens"))
    assert calls == [('Diga\nUser Question: "["a, \\"b\\" {c} 5%","d"]"\n', 77)]


@pytest.mark.parametrize(
    "calls_in_flight, fewest_at_once",
    [(2, 1), (12, 5)],
    ids=["below the cores", "above them"],
)
def test_calls_run_concurrently_up_to_the_limit(
    spark, lakehouse, book, add_to_silver, calls_in_flight, fewest_at_once
):
    def slow_classifier(_):
        start_time = time.time()
        time.sleep(0.3)
        return Completion(json.dumps([start_time, time.time()]))

    add_to_silver(PRODUCTS[: 4 * calls_in_flight])
    ClassificationJob(
        lakehouse, slow_classifier, batch_size=1, calls_in_flight=calls_in_flight
    ).run(spark)
    intervals = [
        json.loads(response)
        for (response,) in rows_of(book.read(MODEL_CALLS).select("response"))
    ]
    peak_concurrency = max(
        sum(start <= ts < end for start, end in intervals) for ts, _ in intervals
    )
    assert len(intervals) == 4 * calls_in_flight
    assert fewest_at_once <= peak_concurrency <= calls_in_flight


@given(st.lists(st.text(), max_size=35))
@settings(max_examples=8, deadline=None, database=None, derandomize=True)
def test_products_are_split_into_full_batches_and_payloads_round_trip(spark, products):
    pending = distinct_products(make_dataframe(spark, zip([*products, None]), SILVER))
    batches_df = batches.collect_batches(batches.assign_batches(pending))
    payloads = rows_of(batches_df.select("batch_no", batches.json_payload("products")))
    expected = enumerate(
        map(list, itertools.batched(sorted(set(products)), batches.BATCH_SIZE))
    )
    assert [(batch_no, json.loads(payload)) for batch_no, payload in payloads] == list(
        expected
    )


def test_instruction_lists_every_field_and_label():
    assert all(
        f'"{name}"' in batches.INSTRUCTION
        for name in (*ANSWER_FIELDS, *CATEGORIES, *EDIBILITY)
    )


def test_invalid_records_are_rejected_without_dropping_valid_ones(
    spark, lakehouse, book, add_to_silver
):
    responses = {
        "a": json.dumps(
            [
                make_answer("invented"),
                make_answer("b"),
                None,
                make_answer("a", categoria="comida"),
            ]
        ),
        "c": json.dumps(
            [
                make_answer("C"),
                make_answer("d", marca="first"),
                make_answer("d", marca="second"),
            ]
        ),
        "e": "Não entendi.",
        "g": None,
    }
    add_to_silver("abcdefg")
    ClassificationJob(
        lakehouse,
        lambda request: Completion(responses[request.products[0]]),
        batch_size=2,
    ).run(spark)
    assert rows_of(book.read(CLASSIFIED).select("item", "marca")) == [
        ("b", "Marca"),
        ("d", "first"),
    ]
    assert rows_of(book.read(REJECTS).select("product", "reason", "response")) == [
        ("a", "invalid", responses["a"]),
        ("c", "not_echoed", responses["c"]),
        ("e", "unreadable", responses["e"]),
        ("f", "unreadable", responses["e"]),
        ("g", "no_response", None),
    ]


@pytest.mark.parametrize(
    "crash_at_write",
    [2, 4, 5],
    ids=["between waves", "before the answers", "before the rejects"],
)
def test_interrupted_run_resumes_without_duplicate_calls(
    spark, lakehouse, book, add_to_silver, monkeypatch, crash_at_write
):
    add_to_silver("abcde")
    job = ClassificationJob(
        lakehouse, keyword_classifier, batch_size=2, calls_per_commit=1
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(tables, "append", fail_on_nth_call(tables.append, crash_at_write))
        job.run(spark)
    job.run(spark)
    assert classified_items(book) == list("abcde")
    assert count_requests_per_product(book) == Counter("abcde")


def test_retried_tasks_store_one_call_and_one_row_per_product(
    spark, lakehouse, book, add_to_silver
):
    task_requests = []

    def crashing_classifier(request):
        if task_requests and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        task_requests.append(request)
        return Completion(
            keyword_classifier(request).response,
            prompt_tokens=TaskContext.get().attemptNumber(),
        )

    add_to_silver(PRODUCTS)
    ClassificationJob(lakehouse, crashing_classifier, batch_size=2).run(spark)
    assert (1,) in rows_of(book.read(MODEL_CALLS).select("prompt_tokens"))
    assert count_requests_per_product(book) == Counter(set(PRODUCTS))
    assert classified_items(book) == sorted(set(PRODUCTS))


def test_processing_stored_calls_is_idempotent(spark, lakehouse, book, monkeypatch):
    book.create_tables()
    call = {
        "call_id": 1,
        "products": ["a", "b"],
        "response": json.dumps(make_answer("a")),
    }
    tables.append(
        make_dataframe(spark, [call, call], MODEL_CALLS), lakehouse.table(MODEL_CALLS)
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(files, "add_note", fail_on_nth_call(files.add_note, 1))
        book.file_stored_calls()
    book.file_stored_calls()
    assert classified_items(book) == ["a"]
    assert rows_of(book.read(REJECTS).select("call_id", "product")) == [(1, "b")]


def test_failed_products_are_retried_then_abandoned_after_max_attempts(
    spark, lakehouse, book, add_to_silver
):
    def flaky_classifier(request):
        answerable = ["easy"] if "easy" in request.products else ["hard"]
        return keyword_classifier(
            Request(
                "",
                [product for product in request.products if product in answerable],
                0,
            )
        )

    add_to_silver(["easy", "hard", "hopeless"])
    job = ClassificationJob(lakehouse, flaky_classifier, max_attempts=3)
    job.run(spark)
    job.run(spark)
    assert count_requests_per_product(book) == {"easy": 1, "hard": 2, "hopeless": 3}
    assert classified_items(book) == ["easy", "hard"]
    assert rows_of(book.read(ABANDONED)) == [("hopeless", 3)]


def test_outage_does_not_count_toward_max_attempts(
    spark, lakehouse, book, add_to_silver
):
    add_to_silver("ab")
    ClassificationJob(lakehouse, lambda _: FAILED_CALL, max_attempts=1).run(spark)
    ClassificationJob(lakehouse, keyword_classifier, max_attempts=1).run(spark)
    assert classified_items(book) == ["a", "b"]


@pytest.mark.parametrize(
    "options, expected",
    [({}, ""), ({"salvage": True}, "ab"), ({"split_to_fit": True}, "abcde")],
    ids=str,
)
def test_recovery_options_for_truncated_responses(
    spark, lakehouse, book, add_to_silver, options, expected
):
    add_to_silver("abcde")
    max_chars = len(json.dumps([classify_by_keyword("a")] * 2)) + 20
    job = ClassificationJob(
        lakehouse,
        lambda request: Completion(keyword_classifier(request).response[:max_chars]),
        max_tokens=130,
        **options,
    )
    job.run(spark)
    assert classified_items(book) == list(expected)


def test_spelling_variants_reuse_existing_classification(
    spark, lakehouse, book, add_to_silver
):
    job = ClassificationJob(lakehouse, keyword_classifier, reuse_spellings=True)
    for new_products in (
        ["Pão Doce 80g", "?"],
        ["PAO  DOCE 80G.", "Pão Doce 90g", "!"],
        [],
    ):
        add_to_silver(new_products)
        job.run(spark)
    assert count_requests_per_product(book) == Counter(
        ["Pão Doce 80g", "?", "Pão Doce 90g", "!"]
    )
    reused = {
        **classify_by_keyword("Pão Doce 80g"),
        "item": "PAO  DOCE 80G.",
        "id": plain.md5("PAO  DOCE 80G."),
    }
    assert rows_of(book.read(CLASSIFIED).where("item LIKE 'PAO%'")) == [
        tuple(reused.values())
    ]


def test_stream_deduplicates_products_across_micro_batches(
    spark, lakehouse, book, add_to_silver
):
    job = ClassificationJob(lakehouse, keyword_classifier)
    add_to_silver(["a", "b", None])
    add_to_silver(["b", "c"])
    job.follow_silver(spark, max_bytes_per_batch=1)
    add_to_silver(["a", "d"])
    job.follow_silver(spark)
    assert count_requests_per_product(book) == Counter("abcd")
    assert classified_items(book) == list("abcd")


def test_completed_responses_are_persisted_when_last_call_raises(
    spark, lakehouse, book, add_to_silver, tmp_path
):
    def failing_classifier(request):
        if "p199" in request.products:
            raise PermissionError("token expired")
        (tmp_path / request.products[0]).touch()
        return keyword_classifier(request)

    products = [f"p{i:03}" for i in range(200)]
    add_to_silver(products)
    with pytest.raises(ClassifierError, match="token expired"):
        ClassificationJob(lakehouse, failing_classifier).run(spark)
    assert book.read(MODEL_CALLS).count() == len(list(tmp_path.iterdir())) > 0
    ClassificationJob(lakehouse, keyword_classifier).run(spark)
    assert count_requests_per_product(book) == Counter(products)


def test_late_arriving_call_with_lower_id_is_processed(spark, lakehouse, book):
    book.create_tables()
    for call_id, product in ((5, "a"), (3, "b")):
        call = {
            "call_id": call_id,
            "products": [product],
            "response": json.dumps(make_answer(product)),
        }
        tables.append(
            make_dataframe(spark, [call], MODEL_CALLS), lakehouse.table(MODEL_CALLS)
        )
        book.file_stored_calls()
    assert classified_items(book) == ["a", "b"]
    assert book.unfiled_calls().isEmpty()


def test_stream_recovers_from_outage_and_source_reset(
    spark, lakehouse, book, add_to_silver
):
    add_to_silver("ab")
    ClassificationJob(lakehouse, lambda _: FAILED_CALL).follow_silver(spark)
    ClassificationJob(lakehouse, keyword_classifier).follow_silver(spark)
    assert classified_items(book) == ["a", "b"]
    tables.empty(spark, lakehouse.table(SILVER))
    add_to_silver("abc")
    ClassificationJob(lakehouse, keyword_classifier).follow_silver(spark)
    assert classified_items(book) == ["a", "b", "c"]
    assert count_requests_per_product(book) == {"a": 2, "b": 2, "c": 1}


def test_invalid_answers_are_replaced_only_by_valid_ones_across_a_crash(
    spark, lakehouse, book, add_to_silver, monkeypatch
):
    def partial_classifier(request):
        return keyword_classifier(
            Request(
                "", [product for product in request.products if product != "stuck"], 0
            )
        )

    book.create_tables()
    add_to_silver(["broken", "fine", "stuck"])
    invalid_rows = [
        make_answer(item, categoria="comida")
        for item in ("broken", "broken", "fine", "stuck", "gone")
    ]
    tables.append(
        make_dataframe(spark, [*invalid_rows, make_answer("fine")], CLASSIFIED),
        lakehouse.table(CLASSIFIED),
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="staged crash"
    ):
        patch.setattr(tables, "replace", fail_on_nth_call(tables.replace, 1))
        ClassificationJob(lakehouse, partial_classifier).reclassify_invalid(spark)
    ClassificationJob(lakehouse, partial_classifier).reclassify_invalid(spark)
    assert count_requests_per_product(book) == {"broken": 1, "stuck": 2}
    assert classified_items(book) == ["broken", "fine", "fine", "gone", "stuck"]
    assert rows_of(book.read(FEATURES)) == [
        (plain.md5("broken"), *classify_by_keyword("broken").values())
    ]


def test_every_product_without_a_valid_answer_is_republished(spark, sf_dir):
    def is_valid(row):
        has_valid_labels = (
            row["categoria"] in CATEGORIES and row["comestivel"] in EDIBILITY
        )
        return has_valid_labels and None not in map(row.get, ANSWER_FIELDS)

    classified = read_snapshot_rows(sf_dir, CLASSIFIED)
    published_ids = {row["id"] for row in read_snapshot_rows(sf_dir, FEATURES)}
    counts = Counter(row["item"] for row in classified)
    expected = [
        (
            item,
            key,
            counts[item],
            key in published_ids,
            *map(classify_by_keyword(item).get, ("categoria", "comestivel")),
        )
        for item in plain.pending_products(
            read_snapshot_rows(sf_dir, SILVER), list(filter(is_valid, classified))
        )
        if counts[item] and (key := plain.md5(item))
    ]
    assert rows_of(queries.reclassify_invalid_answers(spark, sf_dir)) == sort_rows(
        expected
    )


def test_job_rejects_non_positive_batch_size(lakehouse):
    with pytest.raises(ValueError, match="batch_size"):
        ClassificationJob(lakehouse, keyword_classifier, batch_size=0)


def test_numeric_literals_are_preserved_and_malformed_ones_invalidate_the_response(
    spark,
):
    scalars = '{"item": "x", "item": "1 \\"y\\"", "nome": 1.50, "marca": 1E3, "tamanho": -0, "categoria": false, "Nome": 2}'
    calls = [
        {"call_id": 1, "response": scalars},
        {"call_id": 2, "response": '[{"item": 01}]'},
    ]
    assert rows_of(
        answers.parse_records(make_dataframe(spark, calls, MODEL_CALLS))
    ) == [
        (1, 1, '1 "y"', "1.50", "1E3", "-0", None, "false", None),
        (2, 0, None, None, None, None, None, None, None),
    ]


@pytest.mark.parametrize(
    "text",
    [
        'Segue: {"item": "a } {"} e {"item": "b", "marca": {"item": "inner"}} {"item": "cut',
        '{"produtos": [{"item": 1, "x": {"item": "inner"}}, {\n"item": "a"}]}',
        '{\'item\': \'a\'} {"item": "b", "n": NaN} {"item": "c",} {{"item": ""}}',
        '{"note": "{"item": "inside a broken string"}"}',
        '{"item": "a", "item": null} {"item": null, "item": "b"}',
    ],
)
def test_salvage_matches_brute_force_reference(text):
    assert (
        list(map(json.loads, find_records(text))) == plain.salvage_records(text) != []
    )


def test_records_are_salvaged_from_stored_calls(spark, sf_dir):
    def get_string_fields(record):
        return (
            value if isinstance(value, str) else None
            for value in map(record.get, ("item", "marca", "categoria"))
        )

    calls = {
        call["call_id"]: call
        for call in read_snapshot_rows(sf_dir, MODEL_CALLS)
        if call["response"]
    }
    expected = [
        (
            call_id,
            record_no,
            *get_string_fields(record),
            record["item"] in call["products"],
        )
        for call_id, call in calls.items()
        if not isinstance(plain.parse_strict_json(call["response"]), list)
        for record_no, record in enumerate(plain.salvage_records(call["response"]), 1)
    ]
    assert (
        rows_of(queries.salvage_broken_responses(spark, sf_dir))
        == sort_rows(expected)
        != []
    )


@pytest.mark.parametrize(
    "product, expected",
    [
        ("Suco de Uva 6x350ml", ("6x350ml", "Bebida", "SIM")),
        ("ÁGUA SANITÁRIA 1,5 L", ("1,5 L", "Não Alimento", "NÃO")),
        ("Pão Francês", ("N/A", "Alimento", "SIM")),
    ],
)
def test_keyword_classifier_returns_size_category_and_edibility(product, expected):
    record = classify_by_keyword(product)
    assert (record["tamanho"], record["categoria"], record["comestivel"]) == expected
