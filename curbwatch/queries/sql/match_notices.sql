WITH present AS {feed_clock}
FROM {catches_and_releases}
