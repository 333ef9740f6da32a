WITH updates AS {standard_updates}
FROM {violations_of_updates}
