-- However the feed is cut into loads, the stored table ends up as one detection over all of it.
FROM {detect_violations}
