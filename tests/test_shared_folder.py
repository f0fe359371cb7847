"""Where jobs write: the session's shared folder, or a new one in local mode only."""

from lineworks.sources.tables import output_root, shared_folder


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = f"file:{folder}/made-by-context"


class _Session:
    """Stands in for a SparkSession: only the settings and the context's folder."""

    def __init__(self, master, values=None):
        self.conf = _Conf(values or {})
        self.sparkContext = _Context(master)


def test_configured_folder_is_read_not_set():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/x"})
    assert shared_folder(session) == "hdfs:///shared/x"
    assert session.sparkContext.folder is None


def test_local_session_without_folder_gets_one_once():
    session = _Session("local[4]")
    first = shared_folder(session)
    assert first.startswith("file:") and first.endswith("/made-by-context")
    assert shared_folder(session) == first


def test_cluster_session_without_folder_gets_none_and_jobs_refuse():
    session = _Session("yarn")
    assert shared_folder(session) is None
    try:
        output_root(session, "/data/line", "job")
    except RuntimeError as error:
        assert "spark.checkpoint.dir" in str(error)
    else:
        raise AssertionError("a cluster job without a shared folder must not pick one")
