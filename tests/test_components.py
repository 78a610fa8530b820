from jobsignal.operators.components import connected_components


def components(spark, edges):
    frame = spark.createDataFrame(edges, "a long, b long")
    return {r.node: r.component for r in connected_components(frame, "a", "b").collect()}


def test_a_long_chain_is_one_component(spark):
    assert set(components(spark, [(k, k + 1) for k in range(3000)]).items()) == {(k, 0) for k in range(3001)}


def test_separate_components_loops_repeats_and_nulls(spark):
    edges = [(5, 3), (3, 5), (3, 9), (7, 7), (20, 10), (10, 20), (None, 4), (4, None)]
    assert components(spark, edges) == {3: 3, 5: 3, 9: 3, 7: 7, 10: 10, 20: 10}


def test_no_edges(spark):
    assert components(spark, []) == {}


def test_a_round_deals_out_the_edges_three_times(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    sc = spark.sparkContext
    sc.setJobGroup("one star", "")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "50")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        connected_components(spark.createDataFrame([(0, k) for k in range(1, 9)], "a long, b long"), "a", "b")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = [sc.statusTracker().getJobInfo(j) for j in sc.statusTracker().getJobIdsForGroup("one star")]
    stages = {s: sc.statusTracker().getStageInfo(s) for j in jobs for s in j.stageIds}
    # One to find distinct edges, three for the round that shows that they form a star.
    assert sum(s.numCompletedTasks == 50 for s in stages.values() if s) <= 4
