SELECT * FROM outcome_feed
QUALIFY row_number() OVER (PARTITION BY frame_id ORDER BY revision DESC) = 1
