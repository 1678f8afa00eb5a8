from rhymebook.functions import vocabulary as V


def test_alphabet_sizes():
    assert len(V.INITIALS) == 38 and len(set(V.INITIALS)) == 38
    assert len(V.ORDERED_RHYMES) == 58 and len(set(V.ORDERED_RHYMES)) == 58
    assert len(V.known_rhymes()) == 61 and len(set(V.known_rhymes())) == 61
    assert len(V.RHYME_GROUPS) == 16


def _members(groups):
    out = [c for _, members in groups for c in members]
    assert len(out) == len(set(out)), "a value belongs to two classes"
    return set(out)


def test_initial_partitions_cover_the_initials():
    assert _members(V.VOICING_CLASSES) == set(V.INITIALS)
    assert _members(V.ARTICULATION_PLACES) == set(V.INITIALS)
    assert set(V.INITIALS) - _members(V.INITIAL_GROUPS) == set("來日以")


def test_rhyme_groups_and_ordinals():
    grouped = _members(V.RHYME_GROUPS)
    assert set(V.ORDERED_RHYMES) <= grouped
    assert grouped - set(V.ORDERED_RHYMES) == set("諄桓戈")


def test_exact_code_points():
    assert "眞" in V.ORDERED_RHYMES and "真" not in V.known_rhymes()
    assert "羣" in V.INITIALS and "群" not in V.INITIALS
    assert "清" in V.INITIALS and "清" in V.ORDERED_RHYMES
