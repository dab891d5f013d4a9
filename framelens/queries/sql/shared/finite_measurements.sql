CASE WHEN isfinite(COLUMNS('^(event_time|ball_.*|p[0-5]_.*|boost[0-5]_timer)$'))
     THEN COLUMNS('^(event_time|ball_.*|p[0-5]_.*|boost[0-5]_timer)$') END AS "\1"
