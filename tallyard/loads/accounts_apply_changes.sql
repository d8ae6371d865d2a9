SELECT account_id, change_id, changed_at, full_name, email, country, tier, referred_by
FROM account_changes
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type <> 'delete'
