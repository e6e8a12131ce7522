"""DDL schemas for the warehouse tables."""

from subscriber_mart.sources import lake

# Landing
DELIVERED_SNAPSHOTS = """
    uri STRING, subscriber_id BIGINT, account_id BIGINT, dt DATE, plan_id BIGINT, status STRING,
    balance DECIMAL(12,2), remark STRING"""
LANDED_SCORES = f"uri STRING, delivered_at TIMESTAMP, {lake.MODEL_SCORES}"
LANDED_OFFERS = "uri STRING, subscriber_id BIGINT, offer_id BIGINT, score DECIMAL(3,2)"
LANDED_RECHARGES = f"{lake.RECHARGES}, dt DATE, late BOOLEAN"
DATED_EVENTS = f"{lake.ACCOUNT_EVENTS}, dt DATE"

# Rejects
REJECTED_LINES = f"job STRING, load STRING, {lake.DELIVERY_LINES}, reject_reason STRING"
REJECTED_RECORDS = f"{lake.SNAPSHOTS}, raw_record STRING"
REJECTED_ROWS = f"{lake.SNAPSHOTS}, reject_reason STRING"
QUARANTINED_EVENTS = f"job STRING, load STRING, {lake.ACCOUNT_EVENTS}"

# Staging
STAGED_SNAPSHOTS = """
    market STRING, subscriber_id BIGINT, dt DATE, account_id BIGINT, plan_id BIGINT,
    status STRING, balance DECIMAL(12,2), district STRING, remark STRING"""
_LINE_FIELDS = """
    subscriber_id BIGINT, data_dt DATE, account_id BIGINT, plan_id BIGINT, status STRING,
    balance DECIMAL(12,2)"""
STAGED_BASES = (
    f"market STRING, {_LINE_FIELDS}, usage_mb INT, district STRING, activated_on DATE"
)
RESPONSES = (
    f"{lake.RESPONSE_HISTORY}, promised_amount DECIMAL(12,2), delivered_at TIMESTAMP"
)
STAGED_FEEDBACK = f"product STRING, {RESPONSES}"
RANKED_OFFERS = (
    "subscriber_id BIGINT, offer_rank INT, offer_id BIGINT, score DECIMAL(3,2)"
)
DELIVERED_OFFERS = f"load STRING, uri STRING, delivered_at TIMESTAMP, {RANKED_OFFERS}"
MAIL_ENGAGEMENT = """
    market STRING, subscriber_id BIGINT, campaign_id BIGINT, open_count BIGINT,
    click_count BIGINT, bounce_count BIGINT, last_event_at TIMESTAMP, last_kind STRING"""
PREPAID_PROFILES = f"""{_LINE_FIELDS},
    plan_name STRING, fee DECIMAL(12,2), topups_28d BIGINT, amount_28d DECIMAL(22,2),
    no_recharge BOOLEAN, last_topup_dt DATE, low_balance_28d BIGINT, adjustments_28d BIGINT,
    first_seen DATE"""
POSTPAID_PROFILES = f"""{_LINE_FIELDS},
    plan_name STRING, family STRING, fee DECIMAL(12,2), unknown_plan BOOLEAN, status_since DATE,
    plan_changes BIGINT, first_seen DATE"""

# Marts
SUBSCRIBERS = f"market STRING, {_LINE_FIELDS}, first_seen DATE, outcome STRING"
FIXED_SUBSCRIBERS = f"{_LINE_FIELDS}, first_seen DATE"
_RANGE_FIELDS = "market STRING, subscriber_id BIGINT, valid_from DATE, valid_to DATE"
STATUS_RANGES = f"{_RANGE_FIELDS}, status STRING"
RESTATED_RANGES = f"repair INT, {STATUS_RANGES}, difference STRING"
LINE_RANGES = f"{_RANGE_FIELDS}, status STRING, plan_id BIGINT"
PLANS = """
    plan_id BIGINT, in_catalogue BOOLEAN, version_id BIGINT, valid_from DATE, plan_name STRING,
    family STRING, fee DECIMAL(12,2), subscribers BIGINT"""
PLAN_CHANGES = """
    subscriber_id BIGINT, change_dt DATE, old_plan_id BIGINT, new_plan_id BIGINT,
    fee_difference DECIMAL(13,2), direction STRING"""
EVENT_TOTALS = """
    hour_start TIMESTAMP, kind STRING, event_count BIGINT, total_amount DECIMAL(22,2),
    late_events BIGINT"""
EPISODES = """
    subscriber_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, event_count BIGINT,
    lowest_amount DECIMAL(12,2), end_dt DATE"""

# Models
WEIGHTS = "feature STRING, weight DOUBLE"
RECOMMENDED_OFFERS = (
    "subscriber_id BIGINT, offer_rank INT, offer_id BIGINT, score DOUBLE"
)

# Published
_VIEW_FIELDS = """
    subscriber_id BIGINT, account_id BIGINT, plan_id BIGINT, status STRING,
    balance DECIMAL(12,2), data_dt DATE"""
FIXED_VIEW = f"""{_VIEW_FIELDS},
    postpaid_lines BIGINT, postpaid_balance DECIMAL(22,2), is_convergent BOOLEAN,
    score DECIMAL(3,2), response_count BIGINT, last_code STRING"""
POSTPAID_VIEW = f"{_VIEW_FIELDS}, response_count BIGINT, last_code STRING, last_response_at TIMESTAMP"
VIEW_HISTORY = f"{POSTPAID_VIEW}, run_dt DATE"
WINBACK_AUDIENCE = """
    subscriber_id BIGINT, status STRING, last_topup_dt DATE, offer_id BIGINT, score DECIMAL(3,2)"""
SUPPRESSIONS = "subscriber_id BIGINT, reason STRING, sends_7d BIGINT"

# Backups and archives
SNAPSHOT_BACKUP = f"{lake.SNAPSHOTS}, backup_dt DATE"
PLANS_BACKUP = f"{lake.RATE_PLANS}, backup_dt DATE"
EVENTS_BACKUP = f"{lake.ACCOUNT_EVENTS}, backup_dt DATE"
RAW_LINES = f"{lake.DELIVERY_LINES}, delivery_dt DATE"

# Control
CHECK_LOG = """
    job STRING, checked_at TIMESTAMP, market STRING, src DATE, tgt DATE, state INT,
    action STRING"""
REPLAYED_DAYS = """
    run_dt DATE, market STRING, subscriber_id BIGINT, action STRING, data_dt DATE,
    account_id BIGINT, plan_id BIGINT, status STRING, balance DECIMAL(12,2), first_seen DATE"""
FEED_STATES = "feed STRING, loads BIGINT, src DATE, tgt DATE, state INT"
SNAPSHOT_MANIFEST = "market STRING, dt DATE, file_stamp BIGINT, digest BIGINT"
