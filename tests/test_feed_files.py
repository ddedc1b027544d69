"""Load jobs that read delivered text files, each run more than once on one target."""

from reelhouse.plans import financials, soundtracks
from reelhouse.sources.snapshots import committed_path, committed_versions, read_latest
from reelhouse.sources.tables import SCHEMAS


def titles(spark):
    return spark.createDataFrame(
        [(f"tt{i}", "movie", f"Film {i}", None, False, 2000 + i, None, None, "Drama") for i in range(5)], SCHEMAS["title_basics"])


def test_soundtrack_files_load_with_rejects_and_rerun_adds_nothing(spark, tmp_path):
    # Made-up feed lines; the broken ones are deliberate.
    feeds = {
        "songs": 's1,"Rain, ""Again""",\ns2,Sun,3:35\ns3,"Open,1\ns4,one,two,three\ns5,Moon,12.5\n',
        "song_persons": 'n1,"Ann, A.",F,1980-01-02\nn2,Bob,male,1970\nn3,Cy\n',
        "song_credits": "n1,s1\nn2,s1\nn9,s1\n",
        "film_songs": "s1,1\ns5,1\ns5,2\n",
        "soundtrack_films": "1,tt1,Film 1,,,\n2,,Film 2,,,\n",
    }
    for name, text in feeds.items():
        (tmp_path / f"{name}.csv").write_text(text)
    paths = {name: str(tmp_path / f"{name}.csv") for name in feeds}
    roots, rejects = {name: str(tmp_path / name) for name in soundtracks.TARGETS}, str(tmp_path / "rejects")
    for run in (1, 2):
        counts = soundtracks.load_soundtrack_files(spark, paths, titles(spark), roots, rejects)
        assert {r.table_name: r.n_rows for r in counts.collect()} == {"songs": 2, "singer_songs": 2, "person_basics": 1, "title_songs": 2}
        refused = spark.read.parquet(committed_path(spark, rejects, run)).collect()
        assert sorted((r.source, r.record_id or r.line, r.reason) for r in refused) == [
            ("song_persons", "n2", "gender_too_long"), ("song_persons", "n3,Cy", "wrong_field_count"), ("songs", "s2", "bad_duration"),
            ("songs", 's3,"Open,1', "unclosed_quote"), ("songs", "s4,one,two,three", "wrong_field_count")]
    songs = read_latest(spark, roots["songs"], soundtracks.SONGS)
    assert {tuple(r) for r in songs.collect()} == {("s1", 'Rain, "Again"', -1.0), ("s5", "Moon", 12.5)}
    again = soundtracks.load_song_file(spark, paths["songs"], roots["songs"], rejects)
    assert spark.read.parquet(again).count() == 2


def line(i, amount):
    return f"1/2/{2000 + i}\tfilm {i}\tDrama\t$1\t${amount}\n"


def test_box_office_run_reads_new_files_only(spark, tmp_path):
    (tmp_path / "in").mkdir()
    feed, state, target = str(tmp_path / "in" / "*.tsv"), str(tmp_path / "state"), str(tmp_path / "target")
    spark.createDataFrame([("tt4", 7, 7)], financials.TITLE_FINANCIALS).write.parquet(f"{target}/v00000001")  # held before the first load

    def load():
        path = financials.load_feed_files(spark, feed, titles(spark), state, target)
        return {r.title_id: r.box_office for r in spark.read.parquet(path).collect()}

    (tmp_path / "in" / "a b.tsv").write_text(line(1, 10) + line(2, 50) + line(4, 99) + "x\n")
    assert load() == {"tt1": 10, "tt2": 50, "tt4": 7}
    (tmp_path / "in" / "a b.tsv").touch()  # same time stamp or not, a run must not lose or double rows
    (tmp_path / "in" / "c.tsv").write_text(line(1, 30) + line(2, 20) + line(3, 5) + "x\n")
    assert load() == {"tt1": 30, "tt2": 50, "tt3": 5, "tt4": 7}
    versions = committed_versions(spark, target)
    assert load() == {"tt1": 30, "tt2": 50, "tt3": 5, "tt4": 7} and committed_versions(spark, target) == versions
    whole = financials.new_title_financials(
        financials.scan_feed_files(spark, feed), titles(spark), spark.createDataFrame([("tt4", 7, 7)], financials.TITLE_FINANCIALS))
    assert {r.title_id: r.box_office for r in whole.collect()} == load()
    assert [(r.match_rule, r.n_entries) for r in financials.unmatched_in_files(spark, state).collect()] == [("no_candidate", 1)]


def test_a_stopped_run_is_finished_with_the_files_it_had(spark, tmp_path):
    (tmp_path / "in").mkdir()
    feed, state, target = str(tmp_path / "in" / "*.tsv"), str(tmp_path / "state"), str(tmp_path / "target")
    (tmp_path / "in" / "a.tsv").write_text(line(1, 10))
    files = financials.list_files(spark, feed)
    files.write.parquet(f"{state}/files/v00000001")  # noted, then stopped before reading
    (tmp_path / "in" / "b.tsv").write_text(line(2, 20))
    path = financials.load_feed_files(spark, feed, titles(spark), state, target)
    assert {r.title_id: r.box_office for r in spark.read.parquet(path).collect()} == {"tt1": 10, "tt2": 20}
    first = spark.read.parquet(f"{state}/matches/v00000001")
    assert [r.title_id for r in first.collect()] == ["tt1"]
