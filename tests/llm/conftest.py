import io
import pickle

import pytest
from pyspark.serializers import CloudPickleSerializer


class IsolatedWorker(pickle.Unpickler):
    """Unpickles task functions as if on an executor without tallymill installed."""

    def find_class(self, module, name):
        assert not module.startswith(
            "tallymill"
        ), f"{module}.{name} does not travel with its task"
        return id if module.endswith("broadcast") else super().find_class(module, name)


@pytest.fixture(autouse=True)
def tasks_carry_their_code(monkeypatch):
    original_dumps = CloudPickleSerializer.dumps

    def serialize_and_validate(serializer, command):
        pickled = original_dumps(serializer, command)
        IsolatedWorker(io.BytesIO(pickled)).load()
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", serialize_and_validate)
