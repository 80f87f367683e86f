import hashlib
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from tests.llm.corpus import collect_sorted, documents, random_text
from tests.support import make_df
from toposift.sources.scratch import scratch_path

CLEAN_TEXTS = [random_text(seed, 80) for seed in range(90)]


@pytest.fixture(scope="module")
def outcome(spark, tmp_path_factory):
    """Run the pipeline with injected bad documents; return its rows and new scratch directories."""
    data_dir = tmp_path_factory.mktemp("planted")
    benchmark_text = random_text(500, 30)
    # Made-up words stand in for toxic terms.
    toxic = [f"snarf {random_text(seed, 40)} grumblewort" for seed in range(100, 140)]
    injected = [
        CLEAN_TEXTS[0].replace(" ", "", 9),
        f"{CLEAN_TEXTS[1]} more",
        f"{random_text(501, 40)} {benchmark_text}",
    ]
    labels = [
        *((doc_id, 0) for doc_id in range(60)),
        *((doc_id, 1) for doc_id in range(90, 120)),
    ]
    tables = {
        "documents": documents(spark, CLEAN_TEXTS + toxic + injected),
        "labels": make_df(spark, "doc_id bigint, toxic int", labels),
        "benchmark": make_df(
            spark, "item_id bigint, text string", [(0, benchmark_text)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")

    scratch_root = Path(urlparse(scratch_path(spark, "unused")).path).parent
    existing_paths = set(scratch_root.iterdir())
    encoded = collect_sorted(corpus_pipeline.run(spark, str(data_dir)))
    return encoded, set(scratch_root.iterdir()) - existing_paths


def test_stages_remove_only_injected_bad_documents(outcome):
    encoded, _ = outcome
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in CLEAN_TEXTS]
    assert [(row["doc_id"], row["decoded_sha256"]) for row in encoded] == list(
        enumerate(digests)
    )
    assert all(row["n_tokens"] == len(row["token_ids"]) > 0 for row in encoded)


def test_stages_keep_outputs_and_clean_up_intermediate_tables(outcome):
    _, (work_dir,) = outcome
    output_names = [path.name for path in work_dir.iterdir() if path.is_dir()]
    assert sorted(output_names) == sorted(name for name, _ in corpus_pipeline.STAGES)


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, output, monkeypatch
):
    documents(spark, CLEAN_TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    names = [name for name, _ in corpus_pipeline.STAGES]
    started = []

    def make_stub_stage(name):
        def stage(spark, docs, sf_dir):
            started.append(name)
            should_fail = started == names[:4]
            return docs.filter(
                f"IF({should_fail}, raise_error('stopped'), doc_id != {names.index(name)})"
            )

        return name, stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stub_stage(name) for name in names]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), output)
    resumed = collect_sorted(corpus_pipeline.run(spark, str(tmp_path), output))
    assert (
        started == names[:4] + names[3:]
        and [row["text"] for row in resumed] == CLEAN_TEXTS[5:]
    )
    with pytest.raises(ValueError, match="another work folder"):
        corpus_pipeline.run(spark, f"{tmp_path}/.", output)
