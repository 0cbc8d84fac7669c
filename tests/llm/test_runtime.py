from tests.support import local_path
from vaultloom.llm.runtime import run_stages, materialize


def test_run_stages_deletes_intermediate_tables_and_preserves_input(spark):
    files = []

    def track_input_file(df):
        files.append(local_path(df.inputFiles()[0]))
        return df

    def double_ids(df):
        return track_input_file(
            materialize(track_input_file(df).selectExpr("2 * id AS id"))
        )

    result = track_input_file(
        run_stages(materialize(spark.range(3)), [double_ids, double_ids])
    )
    assert sorted(row.id for row in result.collect()) == [0, 4, 8]
    assert [file.exists() for file in files] == [True, False, False, False, True]
