"""Generic DataFrame operators that take their columns as arguments and have no game-specific logic.

Grouped operators take their grouping keys in ``by``; a row with a null key belongs to no group. No
operator moves all of a group's rows into a single task, so a group may be as large as the table.
"""
