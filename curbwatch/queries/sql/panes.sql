WITH updates AS {standard_updates}
FROM {panes_of_updates}
