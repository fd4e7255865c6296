from sortiekit.operators.joins import possible_matches


def test_rows_without_a_match_go_before_the_join(spark):
    rows = spark.range(60_000).selectExpr("if(id = 5, null, id) as id", "id % 3 as other").unionByName(
        spark.range(14).selectExpr("id", "9L as other"))
    keys = spark.range(0, 70_000, 7).selectExpr("if(id = 14, null, id) as id")
    found = possible_matches(rows, keys, "id")
    assert found.columns == rows.columns
    expected = rows.join(keys, "id", "left_semi")
    assert expected.exceptAll(found).isEmpty()
    assert expected.count() <= found.count() <= expected.count() + 60
    assert possible_matches(rows, keys.limit(0), "id").isEmpty()
