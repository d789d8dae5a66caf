SELECT uid FROM members
