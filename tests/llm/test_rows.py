from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from carequeue.llm.rows import store


def test_concurrent_writes_leave_session_config_unchanged(session):
    store(session.range(1), "first")
    original_conf = session.conf.getAll
    with ThreadPoolExecutor(4) as pool:
        stored_dfs = list(
            pool.map(lambda size: store(session.range(size), "numbers"), range(12))
        )
    assert [df.count() for df in stored_dfs] == list(
        range(12)
    ) and session.conf.getAll == original_conf
    assert (
        original_conf["spark.sql.classic.shuffleDependency.fileCleanup.enabled"]
        == "false"
    )
