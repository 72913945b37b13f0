"""Restartable streaming versions of the loads, appends and replays."""

from quarry.streaming.jobs import (
    current_snapshot,
    genre_totals,
    landing_stream,
    products_table,
    sales_table,
    seed_sales_table,
    songs_table,
    start_change_replayer,
    start_genre_totals,
    start_product_loader,
    start_sale_pack_appender,
    start_song_loader,
    write_base_snapshot,
)

__all__ = [
    "current_snapshot",
    "genre_totals",
    "landing_stream",
    "products_table",
    "sales_table",
    "seed_sales_table",
    "songs_table",
    "start_change_replayer",
    "start_genre_totals",
    "start_product_loader",
    "start_sale_pack_appender",
    "start_song_loader",
    "write_base_snapshot",
]
