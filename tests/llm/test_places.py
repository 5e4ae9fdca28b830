from termlake.llm.places import likely_among


def test_all_texts_looked_for_are_found_and_few_others(spark):
    keyed = spark.range(20_000).selectExpr("id % 5000 - 9 doc", "shiftleft(id % 7, 48) check", "id")
    texts = keyed.where("id % 10 = 3").select("doc", "check")
    found = {r["id"] for r in likely_among(keyed, texts).collect()}
    wanted = {r["id"] for r in keyed.join(texts, ["doc", "check"], "left_semi").collect()}
    assert wanted <= found and len(found) < len(wanted) + 100
    assert likely_among(keyed, texts.where("false")).count() == 0
