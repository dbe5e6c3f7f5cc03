-- Each account message once.
SELECT DISTINCT feed_id, customerId, accountId, balance, op, event_time, arrival_time FROM account_feed
