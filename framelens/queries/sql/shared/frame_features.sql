SELECT *, ${derived_features} FROM (${clean_frames})
