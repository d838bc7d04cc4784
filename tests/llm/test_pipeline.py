"""End-to-end pipeline tests on a fully synthetic corpus with injected test cases."""

import corpus_pipeline
from acervo.llm.queries import CORPUS_TABLES
from tests.awkward import write_test_tables
from tests.llm import by_hand, texts
from tests.llm.test_packing import assert_contiguous_packing
from tests.support import assert_same_rows, collect_sorted_rows


def test_pipeline_filters_bad_documents_and_packs_the_rest(
    spark, tmp_path, monkeypatch
):
    benchmark_text = texts.generate_text(999, 25)
    clean = {n: texts.generate_text(n, 200) for n in range(60)} | {
        60: None,
        61: "",
        62: "",
    }
    toxic = {
        n: f"{texts.generate_text(n, 80)} {texts.TOXIC_WORDS[n % 3]}"
        for n in range(100, 140)
    }
    duplicates = {
        200: clean[1],
        201: clean[2].replace("ba", "BA"),
        202: texts.edited(clean[3], 0, 2),
    }
    contaminated = {
        300: f"{texts.generate_text(300, 70)} {benchmark_text} {texts.generate_text(301, 20)}"
    }
    with_pii = {400: f"{texts.generate_text(400, 50)} ann@mail.example"}
    corpus = clean | toxic | duplicates | contaminated | with_pii
    tables = {
        "documents": [(n, text, None, None, None) for n, text in corpus.items()],
        "labels": [(n, None, int(n in toxic)) for n in clean | toxic if n % 4],
        "benchmark": [(1, benchmark_text)],
    }
    schemas = []

    def record_input_schema(stage):
        def wrapper(spark, docs, sf_dir):
            schemas.append(docs.dtypes)
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [
        (name, record_input_schema(stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed_df = corpus_pipeline.run(
        spark, write_test_tables(tmp_path, tables, CORPUS_TABLES)
    )

    assert schemas == [schemas[0]] * 5
    clean_vocabulary = {
        word for text in clean.values() for word in (text or "").split()
    }
    masked_words = [
        w if w in clean_vocabulary else f"{w[:3]}*"
        for w in texts.generate_text(400, 50).split()
    ]
    expected_docs = clean | {400: f"{' '.join(masked_words)} [EMAIL]"}
    pieces = collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    )
    assert_same_rows(pieces, by_hand.pieces(list(expected_docs.items()), 4096))
    assert_contiguous_packing(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"), 4096
    )


def test_masks_terms_unique_to_a_document_containing_an_email(spark, tmp_path):
    rows = [(n, f"write to the harbour {texts.generate_text(n, 5)}") for n in range(20)]
    # The name and email address are synthetic test data.
    documents_df = texts.make_text_df(
        spark, [*rows, (20, "write to Harpsichord Zyx9 ann@mail.example")]
    )
    masked_df = corpus_pipeline.mask_personal_data(spark, documents_df, str(tmp_path))
    assert collect_sorted_rows(masked_df) == [
        *rows,
        (20, "write to har* [TERM] [EMAIL]"),
    ]
