"""Generic DataFrame operators, independent of the room and student domain."""
