"""Declared schemas of the raw tables, so reads never infer types."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, I, S, T, B = LongType(), IntegerType(), StringType(), TimestampType(), BooleanType()

SCHEMAS = {
    "actions": _schema(
        ("action_id", L), ("uid", L), ("aweme_id", L), ("action", S), ("ts", T),
        ("received_at", T), ("watch_ms", I), ("device", S), ("app_version", S), ("ext", S),
    ),
    "video_snapshots": _schema(
        ("aweme_id", L), ("crawled_at", T), ("author_uid", L), ("caption", S), ("create_time", T),
        ("duration_ms", I), ("music_id", L), ("status", S), ("play_count", L), ("digg_count", L),
        ("comment_count", L), ("share_count", L), ("collect_count", L),
    ),
    "comments": _schema(
        ("cid", L), ("aweme_id", L), ("uid", L), ("reply_to_cid", L), ("text", S),
        ("create_time", T), ("digg_count", L), ("ip_label", S), ("crawled_at", T),
    ),
    "comment_labels": _schema(("cid", L), ("sentiment", I), ("annotator", S), ("labeled_at", T)),
    "accounts": _schema(
        ("uid", L), ("sec_uid", S), ("unique_id", S), ("registered_at", T), ("gender", I),
        ("birth_year", I), ("province_code", I), ("is_verified", B), ("account_type", S),
    ),
    "profile_snapshots": _schema(
        ("uid", L), ("crawled_at", T), ("nickname", S), ("signature", S), ("follower_text", S),
        ("following_text", S), ("total_favorited_text", S), ("aweme_count", I), ("ip_label", S),
    ),
    "follows": _schema(
        ("event_id", L), ("follower_uid", L), ("followee_uid", L), ("op", S), ("ts", T), ("source", S),
    ),
    "live_gifts": _schema(
        ("order_id", L), ("room_id", L), ("anchor_uid", L), ("sender_uid", L), ("gift_name", S),
        ("diamond_price", I), ("quantity", I), ("ts", T), ("status", S),
    ),
    "live_views": _schema(("event_id", L), ("room_id", L), ("uid", L), ("ts", T), ("op", S)),
    "provinces": _schema(
        ("province_code", I), ("name", S), ("full_name", S), ("name_en", S), ("aliases", ArrayType(S)),
    ),
}
