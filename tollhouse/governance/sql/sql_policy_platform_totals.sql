-- Visible trips and pay per reader, platform and era.
SELECT * EXCLUDE (max_share) FROM tag_policy_fee_summary
