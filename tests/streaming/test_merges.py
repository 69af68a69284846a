from cartlake import ORDERS, SESSIONS, FolderTopic
from cartlake.streaming.merges import merge_new_messages
from tests.support.shop import at, write_messages


def test_merge_receives_messages_from_each_topic_exactly_once(spark, lake, tmp_path):
    topics = {
        feed: FolderTopic(spark, str(tmp_path / feed.name))
        for feed in (ORDERS, SESSIONS)
    }
    calls = []

    def merge_spy(*message_dfs):
        calls.append([[row.msg_offset for row in df.collect()] for df in message_dfs])

    for new_offsets in ({ORDERS: 1, SESSIONS: 2}, {SESSIONS: 3}, {}):
        for feed, offset in new_offsets.items():
            path = tmp_path / feed.name / f"{offset}.parquet"
            write_messages(path, [(offset, 0, at("2026-04-01"), b"{}")])
        merge_new_messages(merge_spy, topics, lake, "users")
    assert calls == [[[1], [2]], [[], [3]]]
