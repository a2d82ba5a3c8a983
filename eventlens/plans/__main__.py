"""Command line: ``python -m eventlens.plans <job> --input <location> --output <folder>``.

Jobs: hot_items, page_views, unique_visitors, hot_urls, channel_counts,
ad_clicks, ad_clicks_by_province, login_failures, login_failures_arrival,
rising_alarm, route_by_tags, word_count,
ingest_behavior, ingest_ad_clicks, ingest_logins, ingest_marketing,
ingest_sensors, ingest_access_log, sliding_unique_visitors,
hot_items_by_category, user_sessions, related_items, channel_funnel,
account_takeovers, account_rings, abandoned_carts, user_retention, next_pages,
ad_click_spikes, click_cap_by_user, daily_item_totals (adds one delivery of the
click feed to the stored table), user_profiles (``--input`` is the folder of all
feeds), and ad_conversions, which also takes ``--behavior``, the shop click feed.
"""

from __future__ import annotations

import argparse

from eventlens.plans import jobs
from eventlens.session import get_session

JOBS = {
    "hot_items": jobs.run_hot_items,
    "page_views": jobs.run_page_views,
    "unique_visitors": jobs.run_unique_visitors,
    "hot_urls": jobs.run_hot_urls,
    "channel_counts": jobs.run_channel_counts,
    "ad_clicks": jobs.run_ad_clicks,
    "ad_clicks_by_province": jobs.run_ad_clicks_by_province,
    "login_failures": jobs.run_login_failures,
    "login_failures_arrival": lambda s, i, o: jobs.run_login_failures(s, i, o, arrival_order=True),
    "rising_alarm": jobs.run_rising_alarm,
    "route_by_tags": jobs.run_route_by_tags,
    "word_count": jobs.run_word_count,
    "ingest_behavior": lambda s, i, o: jobs.run_ingest(s, "user_behavior", i, o),
    "ingest_ad_clicks": lambda s, i, o: jobs.run_ingest(s, "ad_clicks", i, o),
    "ingest_logins": lambda s, i, o: jobs.run_ingest(s, "login_events", i, o),
    "ingest_marketing": lambda s, i, o: jobs.run_ingest(s, "marketing_events", i, o),
    "ingest_sensors": jobs.run_ingest_sensors,
    "ingest_access_log": jobs.run_ingest_access_log,
    "sliding_unique_visitors": lambda s, i, o: jobs.run_table(s, "sliding_unique_visitors", i, o),
    "hot_items_by_category": lambda s, i, o: jobs.run_table(s, "hot_items_by_category", i, o),
    "user_sessions": lambda s, i, o: jobs.run_table(s, "user_sessions", i, o),
    "related_items": lambda s, i, o: jobs.run_table(s, "related_items", i, o),
    "channel_funnel": lambda s, i, o: jobs.run_table(s, "channel_funnel", i, o),
    "account_takeovers": lambda s, i, o: jobs.run_table(s, "account_takeovers", i, o),
    "account_rings": lambda s, i, o: jobs.run_table(s, "account_rings", i, o),
    "abandoned_carts": lambda s, i, o: jobs.run_table(s, "abandoned_carts", i, o),
    "user_retention": lambda s, i, o: jobs.run_table(s, "user_retention", i, o),
    "next_pages": lambda s, i, o: jobs.run_table(s, "next_pages", i, o),
    "ad_click_spikes": lambda s, i, o: jobs.run_table(s, "ad_click_spikes", i, o),
    "user_profiles": jobs.run_user_profiles,
    "daily_item_totals": jobs.run_daily_item_totals,
    "click_cap_by_user": jobs.run_click_cap_by_user,
    "ad_conversions": jobs.run_ad_conversions,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m eventlens.plans", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="feed table (parquet), or folder of text files or feeds")
    parser.add_argument("--behavior", help="shop click feed, for ad_conversions")
    parser.add_argument("--output", required=True, help="folder for the result tables")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)
    spark = get_session(f"eventlens-{args.job}", args.master)
    inputs = [args.input] if args.behavior is None else [args.input, args.behavior]
    JOBS[args.job](spark, *inputs, args.output)


if __name__ == "__main__":
    main()
