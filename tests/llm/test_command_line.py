from starloft.llm.__main__ import main
from tests.compare import assert_rows_equal
from tests.llm.texts import generate_text, write_corpus


def test_job_writes_report(spark, tmp_path):
    text = generate_text(1, 40)
    output_dir = str(tmp_path / "report")
    data_dir = write_corpus(tmp_path, documents=[(1, text), (2, text)])
    main(["documents_without_repeats", "--data", data_dir, "--out", output_dir], spark)
    assert_rows_equal(
        spark.read.parquet(output_dir), [(1, False, 0, text), (2, True, len(text), "")]
    )
